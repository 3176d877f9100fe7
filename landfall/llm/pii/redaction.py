"""PII detection and redaction for a corpus. Rows are processed independently, so no shuffle is needed."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import from_arrow_type

from landfall.llm.arrays import map_texts
from landfall.llm.corpus import sanitize_text
from landfall.llm.pii.candidates import PREFILTER_PATTERN
from landfall.llm.pii.model import SpanModel
from landfall.llm.pii.patterns import Span

SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
)


def redact_text(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first one's placeholder."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` column of detected PII (`kind`, `start`, `end`, `probability`), ordered by start, then kind.

    Offsets are in code points, and the end is exclusive. Base spans have a null probability. Null or empty text has
    no spans. Detection depends only on the text, so null ids and duplicate rows do not affect it. An existing
    `spans` column is replaced. Empty input returns an empty DataFrame.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        detections = (
            model.find(text.as_py()) if matched else {}
            for text, matched in zip(texts, prefilter_mask)
        )
        return pa.array(
            [
                [(*span, probability) for span, probability in spans.items()]
                for spans in detections
            ],
            SPANS_ARROW_TYPE,
        )

    return docs.withColumn(
        "spans",
        map_texts(
            detect_spans,
            from_arrow_type(SPANS_ARROW_TYPE).simpleString(),
            sanitize_text(),
        ),
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans that `find_personal_data` detects in `text` with placeholders, keeping every row.

    Null text stays null, and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        redacted = [
            redact_text(text, model.find(text))
            for text in texts.filter(prefilter_mask).to_pylist()
        ]
        return pc.replace_with_mask(
            pa.nulls(len(texts), pa.string()),
            prefilter_mask,
            pa.array(redacted, pa.string()),
        )

    # The UDF returns only texts that may have changed; the rest are null and fall back to the original.
    return docs.withColumn(
        "text", coalesce(map_texts(redact, "string", sanitize_text()), "text")
    )
