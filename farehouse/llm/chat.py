"""Chat formatting for conversations whose turns are lists of typed parts: text, images, audio and documents.

A visitor flattens the parts in order. Text is written inline, and each attachment becomes a numbered
placeholder, recorded with its URI and the number of tokens that a model will expand it to::

    <|im_start|>user
    What is in <|image_1|>?<|im_end|>

Every special token starts with ``<|``. Text is escaped by inserting an extra backslash between ``<`` and
``|``, which prevents it from injecting a turn or placeholder. Removing that backslash restores the text.
"""

import base64
import hashlib
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.operators.skew import with_row_number
from farehouse.sources.scratch import distribute_package

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

_FORMATTED_SCHEMA = """
    conv_id bigint, segment bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<placeholder: string, type: string, uri: string, start: bigint, n_tokens: bigint>>,
    n_tokens bigint
"""
_DIGESTS_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_attachments bigint, n_tokens bigint
"""
_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
# Pre-tokenization pattern for byte-level BPE.
_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern's lookahead overflows the tokenizer's stack on very long whitespace runs, so tokenize them in chunks.
_LONG_WHITESPACE = re.compile(r"(\s{4096})")
_BATCH_ROWS = 256


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Settings for counting attachment tokens. A missing or invalid size falls back to ``unknown_tokens``."""

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 258
    unknown_tokens: int = 256


def escape(text: str) -> str:
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(transcript: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` pairs, leaving placeholders in the text."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(transcript)]


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")))


def format_conversations(
    turns: DataFrame,
    vocabulary_file: str,
    token_config: AttachmentTokenConfig = AttachmentTokenConfig(),
    trained_role: str = "assistant",
    segment_turns: int = 1000,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (with any subset of the ``PARTS_SCHEMA`` fields).

    Returns each conversation's ``text``, ``loss_spans`` covering the text written by ``trained_role``,
    ``attachments``, and ``n_tokens``, the token count after attachment expansion. Offsets are in code points.
    ``vocabulary_file`` is a local file of byte-level BPE ranks; each turn delimiter counts as one token.

    Conversations longer than ``segment_turns`` turns are split across rows, so none has to fit in one task.
    Concatenate them in ``segment`` order for the full text; offsets and placeholder numbers reset per segment.

    Turns are ordered by ``turn`` (nulls last), then by role and content; duplicates are kept. A null
    role, text or parts list is treated as empty, and null parts are skipped. Untyped parts are treated as
    text, and unknown types as ``file``. Rows with a null ``conv_id`` form one conversation. Nothing
    is truncated, other columns are ignored, and empty input produces empty output.
    """
    distribute_package(turns.sparkSession)
    vocabulary = turns.sparkSession.sparkContext.broadcast(
        Path(vocabulary_file).read_bytes()
    )
    projected_df = turns.select(
        F.col("conv_id").cast("bigint"), "turn", "role", "parts"
    )
    numbered_df = with_row_number(
        projected_df,
        ["conv_id"],
        [F.asc_nulls_last(name) for name in projected_df.columns[1:]],
        "place",
    )
    segments_df = numbered_df.groupBy(
        "conv_id", F.floor((F.col("place") - 1) / segment_turns).alias("segment")
    ).agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "parts"))).alias("turns")
    )

    def format_segments(segments: Iterator[dict]) -> Iterator[dict]:
        for segment in segments:
            writer = _TranscriptWriter(_tokenizer(vocabulary.value), token_config)
            for turn in segment.pop("turns"):
                writer.visit_turn(
                    turn["role"] or "",
                    turn["parts"] or [],
                    trained=turn["role"] == trained_role,
                )
            yield segment | writer.result()

    return _map_rows(segments_df, format_segments, _FORMATTED_SCHEMA)


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums for verifying that formatting round-trips exactly.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256`` hashes the
    unescaped text in the loss spans. Each conversation is hashed incrementally in segment order.
    """

    def compute_digests(segments: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
            hashes = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
            totals = dict.fromkeys(
                [
                    "n_turns",
                    "loss_chars",
                    "formatted_chars",
                    "n_attachments",
                    "n_tokens",
                ],
                0,
            )
            for segment in conv_segments:
                text, turns = segment["text"], parse_turns(segment["text"])
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]])
                    for span in segment["loss_spans"]
                )
                hashes["turns_sha256"].update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                hashes["loss_sha256"].update(loss_text.encode())
                counts = [
                    len(turns),
                    len(loss_text),
                    len(text),
                    len(segment["attachments"]),
                    segment["n_tokens"],
                ]
                totals = {
                    name: total + count
                    for (name, total), count in zip(totals.items(), counts)
                }
            yield {"conv_id": conv_id} | totals | {
                name: digest.hexdigest() for name, digest in hashes.items()
            }

    return _map_rows(
        formatted_df.repartition("conv_id").sortWithinPartitions("conv_id", "segment"),
        compute_digests,
        _DIGESTS_SCHEMA,
    )


class _TranscriptWriter:
    """Visitor that renders turns and their parts as text, tracking loss spans, attachments and the token count."""

    def __init__(
        self, tokenizer: tiktoken.Encoding, token_config: AttachmentTokenConfig
    ):
        self._tokenizer = tokenizer
        self._expansion = token_config
        self._pieces = []
        self._unwritten = []
        self._loss_spans = []
        self._attachments = []
        self._n_chars = self._n_tokens = 0
        self._trained = False

    def result(self) -> dict:
        metadata = {"loss_spans": self._loss_spans, "attachments": self._attachments}
        return {"text": "".join(self._pieces), "n_tokens": self._n_tokens} | metadata

    def visit_turn(self, role: str, parts: list[dict | None], trained: bool) -> None:
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._trained = trained
        self._write(TURN_START, n_tokens=1)
        self._write(quote(role, safe=" ") + "\n")
        for part in filter(None, parts):
            visitors.get(part.get("type") or "text", self.visit_other)(part)
        self._write_texts()
        self._write(TURN_END + "\n", n_tokens=2)

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, since a special token could span two parts.
        self._unwritten.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        patch_counts = [
            math.ceil(_size(part, dim) / self._expansion.patch_pixels)
            for dim in ("width", "height")
        ]
        self._attach("image", part, math.prod(patch_counts))

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio",
            part,
            math.ceil(_size(part, "seconds") * self._expansion.tokens_per_second),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, _size(part, "pages") * self._expansion.tokens_per_page
        )

    def visit_other(self, part: dict) -> None:
        self._attach("file", part, 0)

    def _attach(self, part_type: str, part: dict, n_tokens: int) -> None:
        self._write_texts()
        placeholder = f"<|{part_type}_{len(self._attachments) + 1}|>"
        n_tokens = n_tokens or self._expansion.unknown_tokens
        self._attachments.append(
            (placeholder, part_type, part.get("uri"), self._n_chars, n_tokens)
        )
        self._write(placeholder, n_tokens)

    def _write_texts(self) -> None:
        text, self._unwritten = escape("".join(self._unwritten)), []
        if text and self._trained:
            self._loss_spans.append((self._n_chars, self._n_chars + len(text)))
        self._write(text)

    def _write(self, text: str, n_tokens: int | None = None) -> None:
        if n_tokens is None:
            n_tokens = sum(
                len(self._tokenizer.encode_ordinary(chunk))
                for chunk in _LONG_WHITESPACE.split(text)
            )
        self._pieces.append(text)
        self._n_chars += len(text)
        self._n_tokens += n_tokens


def _size(part: dict, field: str) -> float:
    size = part.get(field) or 0
    return size if 0 < size < 2**31 else 0


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    return tiktoken.Encoding(
        "chat", pat_str=_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, materializing only a small batch of Python rows at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        results = func(row for chunk in chunks for row in chunk.to_pylist())
        while output_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)
