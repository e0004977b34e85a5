"""PII type definitions: detection patterns, format validators and context keywords."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers, written as regex alternations.
GIVEN_NAMES = (
    "Ahmed|Alice|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth|"
    "Emily|Emma|Fatima|François|Hans|Isabel|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|"
    "Jürgen|Karen|Klaus|Laura|Linda|Lucas|Luis|Maria|María|Marie|Mary|Michael|Mohammed|Olivia|"
    "Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|William"
)
NON_PERSON_WORDS = (
    "Airport|Avenue|Bank|City|College|Company|Corporation|Foundation|Hospital|Hotel|Inc|Institute|"
    "License|Ltd|Museum|National|Park|Press|Public|Road|School|Software|Street|University"
)
NAME_PREFIX_WORDS = (
    "Ask|Call|Contact|Dear|Dr|Frau|Hello|Herr|Hi|Madame|Monsieur|Mr|Mrs|Ms|Señor"
)
STREET_SUFFIXES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street"
TOP_LEVEL_DOMAINS = "com|de|edu|es|eu|fr|gov|info|io|net|org|uk"
CARD_PREFIXES = "2[2-7]|3[0457]|4|5[1-5]|6011|62|65"
CALLING_CODES = "1|7|2[07]|3[0-469]|4[13-9]|5[2-7]|6[1-6]|8[1246]|9[0-2]"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE"
API_KEY_PREFIXES = "AIza|AKIA|gh[pos]_|glpat-|sk-|sk_live_|xox[abp]-"

DIGIT = "[0-9]"
NEVER_MATCH_PATTERN = "(?!)"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one type of PII. All patterns are Java regular expressions.

    ``pattern`` finds leftmost, non-overlapping candidate spans, and only runs on texts that match
    the ``needs`` prefilter. ``is_valid`` validates a span's format. ``known`` and ``harmless`` are
    gazetteer lookups that count for and against the span being PII, and ``cues`` matches context
    keywords. If ``certain`` is set, a valid span is always PII, regardless of the model's score.
    """

    name: str
    pattern: str
    cues: str
    needs: str = DIGIT
    is_valid: Callable[[Column], Column] | None = None
    known: str = NEVER_MATCH_PATTERN
    harmless: str = NEVER_MATCH_PATTERN
    certain: bool = False


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _always_valid(span: Column) -> Column:
    return span.isNotNull()


def _has_valid_octets(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: octet.rlike(r"^0*+(25[0-5]|2[0-4].|1?.?.?)$"),
    )


def _passes_luhn(span: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(span)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        F.length(_extract_digits(span)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _has_phone_length(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(10, 15)


def _is_valid_ssn(span: Column) -> Column:
    return ~span.rlike("^(000|666|9)|-00-|-0000$")


def _passes_iban_check(span: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.regexp_replace(span, " ", ""), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


# The patterns use possessive quantifiers and only match from the start of a character run. They
# find the same spans as the naive patterns, in linear time and constant stack for any run length.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="e-?mail|mail|contact|write|courriel|correo",
        needs="@",
        is_valid=_always_valid,
        known=rf"(?i)\.({TOP_LEVEL_DOMAINS})$",
        harmless="(?i)^(no-?reply|postmaster|webmaster)@",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="ip|host|client|server|address",
        is_valid=_has_valid_octets,
        harmless=r"^(0|127|255)\.",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="card|visa|mastercard|amex|carte|karte|tarjeta",
        is_valid=_passes_luhn,
        known=f"^({CARD_PREFIXES})",
        harmless=r"^.{1,12}$",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="phone|tel|mobile|call|fax|telefon|téléphone|teléfono",
        is_valid=_has_phone_length,
        known=rf"^\+({CALLING_CODES})",
        harmless=r"^.{1,6}$",
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        cues="phone|tel|mobile|call|fax|telefon|téléphone|teléfono",
        is_valid=lambda span: span.rlike(r"^\(?[2-9]"),
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(](?:at|AT)[\])] ?[\w-]++"
        r"(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[\w-]++)++",
        cues="e-?mail|mail|contact|write|courriel|correo",
        needs=r"[\[(](?:at|AT)[\])]",
        is_valid=_always_valid,
        known=rf"(?i)\b({TOP_LEVEL_DOMAINS})$",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="ssn|social security|taxpayer",
        is_valid=_is_valid_ssn,
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        cues="iban|account|konto|compte|cuenta",
        is_valid=_passes_iban_check,
        known=f"^({IBAN_COUNTRIES})",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cues="token|secret|key|api_?key|password|bearer",
        known=f"^({API_KEY_PREFIXES})",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{STREET_SUFFIXES}|St|Way)\b",
        cues="address|lives|resides|ship to",
        known=f" ({STREET_SUFFIXES})$",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{NAME_PREFIX_WORDS})"
        r"(?: \p{Lu}\p{Ll}++)++",
        cues=r"(mr|mrs|ms|dr|herr|frau|monsieur|madame|señora?|name is|name:|signed by)(?=\.? \z)",
        needs=" ",
        known=f"^({GIVEN_NAMES}) ",
        harmless=rf" ({NON_PERSON_WORDS})\b|^(\S++ ){{4}}",
    ),
)
