"""Detect and redact personally identifiable information (PII) in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.pii.labelers import label_candidates
from paysieve.llm.pii.model import SpanModel, fit_span_model
from paysieve.llm.pii.patterns import PATTERNS
from paysieve.llm.text import bind_once, prefix_scan, sanitize_text

BASE_KINDS = tuple(pattern.kind for pattern in PATTERNS if pattern.base)

_UTF32_CHARSET = "UTF-32"
_UTF32_CHAR_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def train_span_model(docs: DataFrame, *, text: str = "text") -> SpanModel:
    """Train a reusable span classifier from the labeling function votes on all of ``docs``."""
    return fit_span_model(
        docs.select(F.inline(bind_once(sanitize_text(text), label_candidates)))
    )


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    *,
    text: str = "text",
    threshold: float = 0.6
) -> DataFrame:
    """Add a ``spans`` column of PII matches: ``kind``, ``start`` and ``end`` in code points, and a ``base`` flag.

    Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are base spans and always
    reported, even where they overlap. Any other candidate is included if its predicted probability is above
    ``threshold`` and no earlier span fully contains it. Spans are sorted by start, then by their order in ``PATTERNS``.
    If ``model`` is omitted, one is trained on ``docs`` in a first pass.

    Texts are scanned in full and never shuffled. A null or empty text has no spans, and identical texts get identical
    spans.
    """
    candidates = bind_once(sanitize_text(text), label_candidates)
    model = model or fit_span_model(docs.select(F.inline(candidates)))
    accepted = F.sort_array(
        F.filter(
            candidates,
            lambda span: span["base"] | (model.probability(span) > threshold),
        )
    )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_max_end(running_max_end: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > running_max_end[i])
            )

        return bind_once(
            F.array_prepend(prefix_scan(spans["end"], F.greatest), 0), filter_by_max_end
        )

    def to_output_struct(span: Column) -> Column:
        kind = F.lit([pattern.kind for pattern in PATTERNS])[span["pattern"]]
        return F.struct(
            kind.alias("kind"),
            *(span[field].alias(field) for field in ("start", "end", "base"))
        )

    return docs.withColumn(
        "spans", F.transform(bind_once(accepted, drop_nested_spans), to_output_struct)
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel | None = None, *, text: str = "text"
) -> DataFrame:
    """Replace every span found by :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including null texts, and all
    other columns are left unchanged.
    """
    packed_df = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    redacted = F.when(
        F.size("spans") > 0, _redact_spans(sanitize_text("text"), F.col("spans"))
    ).otherwise(F.col("text"))
    return (
        find_personal_data(packed_df, model)
        .select(F.col("row").withField(text, redacted).alias("row"))
        .select("row.*")
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    With starts and ends sorted independently, the text to keep is exactly the gaps from each end to the next start.
    """

    def build_redacted_text(utf32_bytes: Column, ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            byte_slice = F.substring(
                utf32_bytes,
                start * _UTF32_CHAR_BYTES + 1,
                (stop - start) * _UTF32_CHAR_BYTES,
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), byte_slice), _UTF32_CHARSET)

        def format_segment(span: Column, i: Column) -> Column:
            segment = F.format_string(
                "%s[%s]", slice_text(ends[i], span["start"]), F.upper(span["kind"])
            )
            return F.when(ends[i] <= span["start"], segment)

        suffix = slice_text(F.element_at(ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, format_segment), suffix)

    # Use a fixed-width encoding so that the cost of a substring depends on its length, not on its offset.
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    return bind_once(
        F.encode(text, _UTF32_CHARSET),
        lambda utf32_bytes: bind_once(
            ends, lambda sorted_ends: build_redacted_text(utf32_bytes, sorted_ends)
        ),
    )
