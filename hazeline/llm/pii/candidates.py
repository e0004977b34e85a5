"""Extraction of candidate PII spans and the evidence flags used by the labelers and classifier.

All operations are row-local, so texts are never shuffled.
"""

from functools import reduce
from itertools import groupby
from operator import add, attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import let, prefix_scan
from hazeline.llm.pii.kinds import PII_KINDS, PiiKind

CONTEXT_CHARS = 32
# Keywords indicating that the following number or code is usually not PII.
NEGATIVE_CUES = "version|release|build|order|invoice|isbn|serial|section|commit|checksum|md5|sha\\d*"

# Flags in a span's evidence bitmask, least significant first. No labeler uses the last four.
EVIDENCE_FLAGS = (
    "valid",
    "invalid",
    "filler",
    "known",
    "harmless",
    "cue",
    "counter_cue",
    "glued",
    "assigned",
    "opens_sentence",
    "has_separator",
    "long",
)
CANDIDATES_TYPE = "array<struct<start:long,kind:int,end:long,evidence:int>>"


def find_candidate_spans(text: Column) -> Column:
    """Return an array of (``start``, ``kind``, ``end``, ``evidence``); empty for a null text.

    Offsets are zero-based, in code points, with ``end`` exclusive. ``kind`` is an index into
    ``PII_KINDS``.
    """
    empty_spans = F.array().cast(CANDIDATES_TYPE)
    kinds_by_prefilter = groupby(
        sorted(PII_KINDS, key=attrgetter("needs")), attrgetter("needs")
    )
    span_arrays = [
        F.when(
            text.rlike(prefilter),
            F.concat(*(_find_spans_of_kind(kind, text) for kind in kinds)),
        )
        for prefilter, kinds in kinds_by_prefilter
    ]
    return F.concat(*(spans.otherwise(empty_spans) for spans in span_arrays))


def has_evidence(span: Column, flag: str) -> Column:
    return span["evidence"].bitwiseAND(1 << EVIDENCE_FLAGS.index(flag)) != 0


def _find_spans_of_kind(kind: PiiKind, text: Column) -> Column:
    """Find the candidate spans of one PII kind.

    Spark does not return the offsets of all regex matches, so they are computed as a cumulative
    sum of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CONTEXT_CHARS))
            after = F.left(gaps[i + 1], F.lit(1))
            evidence = let(
                before,
                lambda before: _compute_evidence_mask(kind, before, matches[i], after),
            )
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(PII_KINDS.index(kind)).alias("kind"),
                end.alias("end"),
                evidence.alias("evidence"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            prefix_scan(segment_lengths.cast("array<long>"), add), build_span
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, kind.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(CANDIDATES_TYPE)
        )

    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_spans_if_matched
    )


def _compute_evidence_mask(
    kind: PiiKind, before: Column, span: Column, after: Column
) -> Column:
    def build_bitmask(is_valid: Column) -> Column:
        is_invalid = is_valid.eqNullSafe(False)
        flags = {
            "valid": is_valid.eqNullSafe(True),
            "invalid": is_invalid,
            "filler": span.rlike(r"^(\p{L}++) \1\b|^\W*+([0-9])(?:\W|\2)*+$"),
            "known": ~is_invalid & span.rlike(kind.known),
            "harmless": span.rlike(kind.harmless),
            "cue": before.rlike(rf"(?iu)(?<!\p{{L}})(?:{kind.cues})(?!\p{{L}})"),
            "counter_cue": before.rlike(
                rf"(?i)\b({NEGATIVE_CUES})( (number|no|id))?\W{{1,3}}\z"
            ),
            "glued": F.concat(F.right(before, F.lit(1)), after).rlike(r"[\p{L}\p{N}]"),
            "assigned": before.rlike(r"""[=:] ?["']?\z"""),
            "opens_sentence": before.rlike(r"(\A|\n|[.!?] )\z"),
            "has_separator": span.rlike("[ .-]"),
            "long": F.length(span) > CONTEXT_CHARS,
        }
        return reduce(
            add,
            (
                flags[name].cast("int") * 2**bit
                for bit, name in enumerate(EVIDENCE_FLAGS)
            ),
        )

    return let(
        kind.is_valid(span) if kind.is_valid else F.lit(None).cast("boolean"),
        build_bitmask,
    )
