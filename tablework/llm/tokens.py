"""Exact token counts and token ids of whole texts, encoded in batches inside Arrow functions.

Byte-pair tokenizers first cut a text into pre-tokens and never merge across them. A text
can therefore be cut at boundaries that always separate pre-tokens, its pieces encoded on
their own, and the results joined. ``PieceEncoder`` does this and encodes every distinct
piece once, which is several times faster than encoding running text and bounds the
memory of a very long one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.shingles import text_blocks
from tablework.session import ship_package

BATCH_BYTES = 1 << 20
CACHE_PIECES = 400_000
#: A single space between two visible characters starts a new pre-token in every layout.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
_LATIN = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
#: Letters that need no normalisation, then marks: one pre-token each.
_PLAIN = re.compile(rf"([A-Za-z{_LATIN}]*)([.,;:!?*$%&#|()\-]*)")
#: Texts with longer unbroken runs go to the tokenizer's own library, which merges them faster.
_LONG_RUN = re.compile(r"\S{2000}|\s{2000}")
#: The pattern by which byte-level tokenizers split texts.
_BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                     r"|\s+(?!\S)|\s+")


class PieceEncoder:
    """Values of the pieces of a text: token counts, or ids as little-endian uint32 bytes.

    ``ids`` chooses the second. Special strings inside a text are handled as the
    tokenizer's default does; no begin, end or added tokens are included.
    """

    def __init__(self, path: str, ids: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.ids = ids
        self.layout = "whole"
        self.known: dict[str, int | bytes] = {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._rows = lambda texts: model.encode(texts, num_threads=1)
            return
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        self._rows = lambda texts: [
            e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.layout = _layout(spec)
        if self.layout == "ranks":
            self._ranked = _ranked(spec)
        elif self.layout == "words":
            self._merge = model.model.tokenize
            self._letters = str.maketrans(_byte_letters(_LATIN))

    def encode(self, texts: list[str]) -> list[int | bytes]:
        """Values of whole texts, straight from the tokenizer's library."""
        return [self._value(ids) for ids in self._rows(texts)]

    def _value(self, ids: list[int]) -> int | bytes:
        return np.array(ids, "<u4").tobytes() if self.ids else len(ids)

    def values(self, text: str) -> Iterator[list[int | bytes]]:
        """The values of a text's pieces in order, one list for each bounded segment."""
        if self.layout == "whole" or not text:
            yield self.encode([text]) if text else []
            return
        start = 0
        while start < len(text):
            cut = _BOUNDARY.search(text, start + BATCH_BYTES) if len(text) - start > BATCH_BYTES \
                else None
            end = cut.start() if cut else len(text)
            yield self._segment(text[start:end])
            start = end

    def _segment(self, segment: str) -> list[int | bytes]:
        if self.layout == "ranks":
            if _LONG_RUN.search(segment):
                return self.encode([segment])
            ids = self._ranked.encode_to_numpy(segment, allowed_special="all")
            return [ids.astype("<u4").tobytes() if self.ids else len(ids)]
        known, pieces = self.known, segment.replace("\n", " ").split(" ")
        self._learn([p for p in set(pieces) if p not in known])
        return [known[p] for p in pieces]

    def _learn(self, new: list[str]) -> None:
        """Encode new words: ordinary ones by the merges alone, all others in one batch."""
        rest = []
        for piece in new:
            word = _PLAIN.fullmatch(piece)
            if word:
                letters, marks = word.groups()
                self.known[piece] = self._value([t.id for part in (
                    letters.lower().translate(self._letters), marks) if part
                    for t in self._merge(part)])
            else:
                rest.append(piece)
        self.known.update(zip(rest, self.encode(rest), strict=True))

    def forget(self) -> None:
        """Keep the memory of known pieces bounded; call between texts."""
        if len(self.known) > CACHE_PIECES:
            self.known.clear()


def _layout(spec: dict) -> str:
    """How texts may be cut: "words" at any space, "ranks" before one; "whole": not at all."""
    before, normal = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if before.get("type") == "ByteLevel" and before.get("use_regex") \
            and not before.get("add_prefix_space") and not normal:
        return "ranks"
    steps = [s.get("type") for s in (normal or {}).get("normalizers", [])]
    first = (before.get("pretokenizers") or [{}])[0]
    if steps == ["NFC", "Replace", "Lowercase"] and first.get("type") == "Split" \
            and first.get("behavior") == "Removed" and first.get("invert") \
            and r"[^\s\p{L}\p{N}]+" in first["pattern"].get("Regex", ""):
        return "words"
    return "whole"


def _byte_letters(characters: str) -> dict[str, str]:
    """How byte-level tokenizers spell characters: one printable letter for each byte."""
    from tokenizers.pre_tokenizers import ByteLevel

    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {c: spell(c)[0][0] for c in characters}


def _ranked(spec: dict):
    """A ``tiktoken`` encoding of a byte-level vocabulary; it gives the same ids, faster.

    The ids of such a vocabulary follow the order of its merges, so they serve as ranks.
    """
    import tiktoken

    spelled = _byte_letters("".join(map(chr, range(0x800))))
    letter_byte = {letter: byte for c, text in spelled.items()
                   for letter, byte in zip(text, c.encode(), strict=True)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    order = sorted((i, t) for t, i in spec["model"]["vocab"].items() if t not in special)
    # the few bytes that no two-byte character has are the letters not seen yet, in order
    unseen = iter(sorted(set(range(256)) - set(letter_byte.values())))
    for letter in sorted({c for _, t in order for c in t} - letter_byte.keys()):
        letter_byte[letter] = next(unseen)
    ranks = {bytes(letter_byte[c] for c in token): i for i, token in order}
    return tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def by_text(path: str, ids: bool, text_index: int,
            build: Callable[[pa.RecordBatch, PieceEncoder], Iterator[pa.RecordBatch]]
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """An Arrow function that hands ``build`` slices of about ``BATCH_BYTES`` of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path, ids)
        for batch in batches:
            for first, _, offsets in text_blocks(batch.column(text_index), BATCH_BYTES):
                yield from build(batch.slice(first, len(offsets) - 1), encoder)
                encoder.forget()
    return run


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer_path`` names a ``tokenizers`` JSON file or a ``sentencepiece`` model that
    every executor can read. Returns one row per input row: ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). A null text
    counts as empty, with 0 bytes and tokens. Repeated rows and null ids stay as they
    are; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def build(part: pa.RecordBatch, encoder: PieceEncoder) -> Iterator[pa.RecordBatch]:
        counts = [sum(map(sum, encoder.values(t or ""))) for t in part.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), pa.array(counts, pa.int64())],
            names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("doc_id"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    counted = slim.mapInArrow(by_text(tokenizer_path, False, 2, build),
                              f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
