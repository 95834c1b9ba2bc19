"""Jobs: SQL business reports, batch jobs with published outputs, and
ready-to-run functions over a folder of tables."""
