"""Detect and redact PII in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import let, prefix_scan
from hazeline.llm.pii.candidates import find_candidate_spans, has_evidence
from hazeline.llm.pii.kinds import PII_KINDS
from hazeline.llm.pii.model import SpanClassifier


def detect_pii_spans(
    text: Column, model: SpanClassifier, min_probability: float = 0.6
) -> Column:
    """Return the PII spans in ``text`` as an array of (``kind``, ``start``, ``end``, ``certain``).

    Valid emails, IP addresses, card numbers and international phone numbers are ``certain`` and
    always included. The model adds spans of other kinds, and may accept one that failed format
    validation as ``suspected_<kind>``. Spans of different kinds may overlap. They are sorted by
    start offset, then by ``PII_KINDS`` order. Offsets are zero-based code point indices, with an
    exclusive end. Null or empty text has no spans.
    """
    kind_names, certain_flags = (
        F.lit([getattr(k, field) for k in PII_KINDS]) for field in ("name", "certain")
    )

    def is_certain(span: Column) -> Column:
        return certain_flags[span["kind"]] & has_evidence(span, "valid")

    def to_output_struct(span: Column) -> Column:
        prefix = F.when(has_evidence(span, "invalid"), "suspected_").otherwise("")
        return F.struct(
            F.concat(prefix, kind_names[span["kind"]]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            is_certain(span).alias("certain"),
        )

    accepted_spans = F.filter(
        find_candidate_spans(text),
        lambda span: is_certain(span) | (model.probability(span) >= min_probability),
    )
    return F.transform(F.sort_array(accepted_spans), to_output_struct)


def with_pii_spans(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Add or replace the ``spans`` column by running ``detect_pii_spans`` on the full ``text``.

    Preserves all rows and other columns, including duplicates and nulls. Requires no shuffle.
    """
    return docs.withColumn("spans", detect_pii_spans(F.col("text"), model))


def redact(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first span. Null texts and
    texts without PII are unchanged. Preserves all rows and other columns. Requires no shuffle.
    """
    text = F.col("text")

    def mask_if_present(spans: Column) -> Column:
        # Array slicing is linear in the slice length; substring would rescan the text on each call.
        masked_text = let(F.split(text, ""), lambda chars: _mask_spans(chars, spans))
        return F.when(F.size(spans) > 0, masked_text).otherwise(text)

    return docs.withColumn("text", let(detect_pii_spans(text, model), mask_if_present))


def _mask_spans(chars: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        char_slice = F.slice(chars, (start + 1).cast("int"), (end - start).cast("int"))
        return F.array_join(char_slice, "")

    def build_masked_text(running_max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.array_max(running_max_ends), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return let(prefix_scan(spans["end"], F.greatest), build_masked_text)
