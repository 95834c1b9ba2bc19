"""DataFrame operators: customer statistics, signals, scoring, review views,
profiling, cleaning, trends, refund-workflow and review-outcome analytics."""
