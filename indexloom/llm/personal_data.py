"""Detect and redact personal data (PII) in text. Uses only built-in functions and does not shuffle large inputs.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower their score. The patterns never backtrack over a long run, so runtime is linear in the text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from indexloom.functions.caching import built_once
from indexloom.llm.text import eval_once, text_or_empty
from indexloom.operators.skew import ensure_parallelism

SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, score double>>"
_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.3
# Context words indicating that a number is not PII.
_NEGATIVE_CONTEXT_WORDS = "build|invoice|isbn|order|release|serial|sku|version"
_RUNNING_TOTAL_BATCH_SIZE = 256
_CHARACTERS_PER_CHUNK = 256
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}


def passes_luhn(candidate: Column) -> Column:
    """Check that a candidate has 13 to 19 digits and a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(candidate)
    checksum = _array_sum(transform(split(reverse(digits), ""), luhn_term))
    return when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def passes_mod_97(candidate: Column) -> Column:
    """Check that an uppercase alphanumeric candidate has a valid IBAN length and check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(candidate, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return F.length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _iban_pattern() -> str:
    """Build the IBAN regex. Per-country lengths keep trailing capitals, such as BIC, out of the checksum."""
    by_length = [
        rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ]
    fallback = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return (
        "(?=[A-Z]{2}[0-9]{2})(?<![A-Za-z0-9])(?:"
        + "|".join([*by_length, fallback])
        + ")(?![A-Za-z0-9])"
    )


def _is_ip_address(candidate: Column) -> Column:
    return forall(
        split(candidate, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _has_phone_length(candidate: Column) -> Column:
    return F.length(_extract_digits(candidate)).between(9, 15)


def _is_valid_ssn(candidate: Column) -> Column:
    return ~candidate.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class PiiDetector:
    """Detection rule for one kind of PII. `context` is a regex of lowercase words that boost the score.

    If `certain` is set, valid matches are reported regardless of score. Every match must contain a digit or an `@`.
    """

    kind: str
    pattern: str
    validator: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False


PII_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.8,
        "contact|e-?mail|mailto|write",
        certain=True,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.6,
        "address|host|ip|server",
        certain=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        passes_luhn,
        0.7,
        "card|credit|debit|mastercard|visa",
        certain=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _has_phone_length,
        0.7,
        "call|fax|mobile|phone|tel",
        certain=True,
    ),
    PiiDetector(
        "iban", _iban_pattern(), passes_mod_97, 0.8, "account|bank|iban|transfer"
    ),
    PiiDetector(
        "ssn",
        r"(?<![A-Za-z0-9+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])",
        _is_valid_ssn,
        0.4,
        "social security|ssn|taxpayer",
    ),
    PiiDetector(
        "local_phone",
        r"(?<![A-Za-z0-9(+]|[0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        _has_phone_length,
        0.3,
        "call|fax|mobile|phone|tel",
    ),
)


def detect_pii(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = PII_DETECTORS,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each full text and return `doc_id` and its PII `spans`: `kind`, `start`, `end` and `score`.

    Offsets are zero-based code point indices with an exclusive end. Spans are ordered by detector,
    then by start. Each detector takes the leftmost non-overlapping matches, and substrings of a match
    that fails validation are not retried. Spans of different kinds may overlap.

    A null or empty text has no spans. Each row is scanned independently, including duplicate rows and
    rows with null ids. Empty input returns no rows.
    """
    texts = ensure_parallelism(
        docs.select("doc_id", text_or_empty().alias("text")), "doc_id"
    )
    return texts.select(
        "doc_id", _detect_all_spans(tuple(detectors), min_score).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = PII_DETECTORS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span that `detect_pii` finds in `text` with `<kind>`, preserving all other columns.

    Overlapping spans merge into one placeholder, named after the earliest span (the longest on ties). Null texts
    and texts without spans are unchanged. Duplicate rows and null ids are preserved. Empty input returns no rows.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _replace_spans(text, spans)).otherwise(text)

    return ensure_parallelism(docs, "doc_id").withColumn(
        "text", eval_once(_detect_all_spans(tuple(detectors), min_score), redact)
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging overlaps.

    With starts and ends sorted independently, gaps between spans can only lie between end i - 1 and start i.
    """

    def build_redacted_text(parts: Column) -> Column:
        def replace_span(span: Column, index: Column) -> Column:
            gap_start = zeroifnull(get(parts["ends"], index - 1))
            gap = _substring_from_chunks(parts["pieces"], gap_start, span["start"])
            return when(
                gap_start <= span["start"],
                concat(gap, lit("<"), span["kind"], lit(">")),
            )

        tail = _substring_from_chunks(
            parts["pieces"], element_at(parts["ends"], -1), F.length(text)
        )
        return concat(array_join(transform(parts["spans"], replace_span), ""), tail)

    def to_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span["kind"].alias("kind"),
        )

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHARACTERS_PER_CHUNK}}}"), 0)
    ordered = sort_array(transform(spans, to_sort_key))
    ends = sort_array(spans["end"])
    return eval_once(
        struct(chunks.alias("pieces"), ordered.alias("spans"), ends.alias("ends")),
        build_redacted_text,
    )


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text, which avoids scanning from the start of the text on every call."""
    first, last = (
        floor(position / _CHARACTERS_PER_CHUNK).cast("int") for position in (start, end)
    )
    segment = array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return substring(
        segment,
        (start % _CHARACTERS_PER_CHUNK + 1).cast("int"),
        (end - start).cast("int"),
    )


@built_once
def _detect_all_spans(detectors: tuple[PiiDetector, ...], min_score: float) -> Column:
    text = col("text")
    spans = concat(
        *[_detect_spans(text, detector, min_score) for detector in detectors]
    )
    return when(text.rlike("[0-9@]"), spans).otherwise(array()).cast(SPANS_SCHEMA)


def _detect_spans(text: Column, detector: PiiDetector, min_score: float) -> Column:
    """Return one detector's spans, deriving offsets from the cumulative lengths of matches and the gaps before them."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, index: Column) -> Column:
                score = _score_match(detector, gaps[index], gaps[index + 1]).alias(
                    "score"
                )
                start = (ends[index] - F.length(match)).alias("start")
                end = ends[index].alias("end")
                span = struct(lit(detector.kind).alias("kind"), start, end, score)
                return when(detector.validator(match), span)

            threshold = 0.0 if detector.certain else min_score
            return F.filter(
                transform(matches, build_span), lambda span: span["score"] >= threshold
            )

        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return eval_once(eval_once(segment_lengths, _running_totals), build_spans)

    def locate_matches_if_any(matches: Column) -> Column:
        spans = eval_once(
            split(text, detector.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return eval_once(
        regexp_extract_all(text, lit(detector.pattern), 0), locate_matches_if_any
    )


def _score_match(detector: PiiDetector, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(_CONTEXT_BEFORE)), left(after, lit(_CONTEXT_AFTER))
    )
    positive_match, negative_match = (
        context.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")
        for keywords in (detector.context, _NEGATIVE_CONTEXT_WORDS)
    )
    score = F.round(
        detector.score + _CONTEXT_WEIGHT * (positive_match - negative_match), 2
    )
    return least(greatest(score, lit(0.0)), lit(1.0))


def _running_totals(values: Column) -> Column:
    """Return the running totals of a non-empty array. Sums in batches because each append copies the array."""

    def prefix_sums(start: Column, terms: Column) -> Column:
        initial = array(start).cast("array<int>")
        return aggregate(
            terms, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )

    def scan_batches(batches: Column) -> Column:
        starts = F.slice(
            prefix_sums(lit(0), transform(batches, _array_sum)), 1, size(batches)
        )
        return zip_with(
            starts,
            batches,
            lambda start, batch: F.slice(
                prefix_sums(start, batch), 2, _RUNNING_TOTAL_BATCH_SIZE
            ),
        )

    batch_starts = sequence(lit(1), size(values), lit(_RUNNING_TOTAL_BATCH_SIZE))
    return flatten(
        eval_once(
            transform(
                batch_starts,
                lambda start: F.slice(values, start, _RUNNING_TOTAL_BATCH_SIZE),
            ),
            scan_batches,
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def _extract_digits(candidate: Column) -> Column:
    return regexp_replace(candidate, "[^0-9]", "")
