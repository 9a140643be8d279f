"""Detect and mask personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds every anchor that may indicate PII: at-signs, digits, URL schemes
and keywords that precede an identifier. Parsers run only at those positions.

Both operators are map-only, with no shuffle. Each row, including duplicates, is scanned in full
and independently, in linear time. Other columns pass through unless an output column overwrites
them.
"""

from collections.abc import Callable, Iterable
from functools import cache
from string import digits
from typing import NamedTuple

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from freshtable.llm import pii_parsers as parsers
from freshtable.llm.batches import sanitize_utf8, with_computed_columns
from freshtable.llm.rows import unpack_row_struct, row_struct


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class _Detector(NamedTuple):
    kind: str
    parse: Callable[[str, int, int, int], parsers.Candidate | None]
    anchors: Iterable[str]


# Schemes whose URLs can contain credentials.
_SCHEMES = "amqp ftp http https imap ldap mongodb mysql postgres postgresql redis sftp smtp ssh"

# Anchors are case-insensitive. Spans with the same start are listed in this order.
_DETECTORS = (
    _Detector("email", parsers.email, ["@"]),
    _Detector("ip", parsers.ipv4, [f".{digit}" for digit in digits]),
    _Detector("card", parsers.card, digits),
    _Detector("phone", parsers.phone, [f"+{digit}" for digit in digits]),
    _Detector(
        "local_phone",
        parsers.local_phone,
        ["fax", "mobile", "phone", "tel", "telephone"],
    ),
    _Detector(
        "login", parsers.url_login, [f"{scheme}://" for scheme in _SCHEMES.split()]
    ),
    _Detector(
        "ipv6", parsers.ipv6, ["http://[", "https://[", "inet6", "ip address", "ipv6"]
    ),
    _Detector("iban", parsers.iban, ["iban"]),
    _Detector("ssn", parsers.social_security, ["social security", "ssn"]),
    _Detector("account", parsers.account, ["account", "acct", "customer", "passport"]),
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SPANS_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE)})
_MASKED_RESULT_TYPE = pa.struct({"masked": pa.string()})


def find_pii(docs: DataFrame) -> DataFrame:
    """Add the PII ``spans`` (``kind``, ``start``, ``end``) in each ``text``, ordered by start.

    Spans of one kind are the leftmost non-overlapping matches; different kinds may overlap.
    Null or empty text has no spans.
    """

    def find_batch_spans(texts: pa.Array) -> pa.StructArray:
        return pa.array(
            [(find_spans(text),) for text in texts.to_pylist()], _SPANS_RESULT_TYPE
        )

    return with_computed_columns(
        docs, sanitize_utf8(), _SPANS_RESULT_TYPE, find_batch_spans
    )


def mask_pii(docs: DataFrame, length: str | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. If ``length`` names a column in
    ``docs``, it is updated to the masked text's length in code points. Rows without spans,
    including those with null text, are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.StructArray:
        return pa.array(
            [(_mask_text(text),) for text in texts.to_pylist()], _MASKED_RESULT_TYPE
        )

    masked_df = with_computed_columns(
        docs.select(row_struct()),
        sanitize_utf8("row.text"),
        _MASKED_RESULT_TYPE,
        mask_batch,
    )
    output_columns = {"text": coalesce("masked", "row.text")}
    if length in docs.columns:
        new_length = F.length("masked").cast(docs.schema[length].dataType)
        output_columns[length] = coalesce(new_length, col("row")[length])
    return unpack_row_struct(masked_df.withColumns(output_columns), *output_columns)


def find_spans(text: str) -> list[Span]:
    # Map each code point to one ASCII character to preserve offsets.
    normalized = text.encode("ascii", "replace").lower().decode()
    min_starts, matches = [0] * len(_DETECTORS), []
    for last_index, (detector_index, anchor_length) in _get_automaton().iter(
        normalized
    ):
        start, min_start = last_index + 1 - anchor_length, min_starts[detector_index]
        if start >= min_start and (
            candidate := _DETECTORS[detector_index].parse(
                text, start, last_index + 1, min_start
            )
        ):
            min_starts[detector_index] = candidate.end
            if candidate.valid:
                matches.append((candidate.start, detector_index, candidate.end))
    return [
        Span(_DETECTORS[detector_index].kind, start, end)
        for start, detector_index, end in sorted(matches)
    ]


def _mask_text(text: str) -> str | None:
    """Return the masked text, or None if it has no PII, to avoid sending it back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end in find_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


@cache
def _get_automaton() -> Automaton:
    automaton = Automaton()
    for detector_index, detector in enumerate(_DETECTORS):
        for anchor in detector.anchors:
            automaton.add_word(anchor, (detector_index, len(anchor)))
    automaton.make_automaton()
    return automaton
