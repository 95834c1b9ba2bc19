"""The pieces of a SentencePiece model file, and texts cut into parts that encode by themselves."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import cached_property

from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
_PARTS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def model_path(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """A model file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores; `merges` tells a model of merged pairs from a unigram model."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merges: bool
    dummy_prefix: bool
    unknown: int
    ids: dict[str, int] = field(repr=False)
    bytes: dict[int, int] = field(repr=False)

    def marked(self, text: str) -> str:
        """The text as the pieces see it: spaces visible, with one before the first word."""
        return (SPACE if self.dummy_prefix and text else "") + text.replace(" ", SPACE)

    def parts(self, text: str) -> list[str]:
        """The marked text cut before each word; no piece reaches across such a cut."""
        return _PARTS.findall(self.marked(text))

    def unknown_ids(self, character: str) -> list[int]:
        """A character outside the vocabulary: its bytes, or the unknown piece if the model has none for bytes."""
        return [self.bytes[b] for b in character.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    @cached_property
    def shown(self) -> list[str]:
        """What each piece adds to a decoded text: itself, one escaped byte, or nothing for control pieces."""
        text = {
            NORMAL: lambda p: p,
            USER_DEFINED: lambda p: p,
            UNKNOWN: lambda p: " ⁇ ",
            BYTE: lambda p: bytes([int(p[3:5], 16)]).decode("utf-8", "surrogateescape"),
        }
        return [text.get(kind, lambda p: "")(piece) for piece, kind in zip(self.pieces, self.kinds, strict=True)]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of piece ids."""
        spelled = "".join(map(self.shown.__getitem__, ids)).encode("utf-8", "surrogateescape")
        text = spelled.decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a model file that does not rewrite texts; raises ValueError for one that does."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, pieces = model.normalizer_spec, [p.piece for p in model.pieces]
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError(f"{path} normalises texts before it encodes them")
    kinds = tuple(p.type for p in model.pieces)
    usable = {p: i for i, p in enumerate(pieces) if kinds[i] in (NORMAL, USER_DEFINED)}
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in usable):
        raise ValueError(f"{path} has pieces that reach over several words")
    return Vocabulary(
        tuple(pieces),
        tuple(p.score for p in model.pieces),
        kinds,
        model.trainer_spec.model_type == 2,
        rules.add_dummy_prefix,
        kinds.index(UNKNOWN),
        usable,
        {int(p[3:5], 16): i for i, p in enumerate(pieces) if kinds[i] == BYTE},
    )
