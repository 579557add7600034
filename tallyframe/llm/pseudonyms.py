"""Replace PII in text with format-preserving pseudonyms, using only built-in Spark expressions.

The same value gets the same pseudonym in every document, with no lookup table or shuffle. Anyone with the key can
restore the originals, so this is pseudonymization, not anonymization. The key appears in query plans and event logs
unless it is redacted with `spark.sql.redaction.string.regex`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyframe.llm.feistel import FeistelCipher
from tallyframe.llm.frames import let, with_struct_fields
from tallyframe.llm.personal_formats import PII_FORMATS, PiiFormat, interleave

# A match must not be part of a longer word or dotted number. A date may be followed by a time component.
_CANDIDATE_PATTERN = rf"(?<!\w)(?<!\d\.)(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})(?:(?=T\d\d:)|(?!\w|\.\d))"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace email and IP addresses, dates, and phone, card, IBAN and social security numbers in `text`.

    Adds `kinds`, the kind of each replaced value in order, and the count `n_replaced`. A pseudonym has the same length
    as the original and passes the same validation. Values that fail checksum, range or calendar validation are left
    unchanged, as is all other text. Null and empty texts pass through, and long texts are scanned in full.

    Duplicate rows get identical results. Other columns are preserved unless they share a name with an output column.
    Empty input returns no rows.
    """
    return with_struct_fields(docs, _permute_text(col("text"), key, inverse=False))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Undo `pseudonymize` with the same key."""
    return with_struct_fields(docs, _permute_text(col("text"), key, inverse=True))


def _permute_text(text: Column, key: str, inverse: bool) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a key.")

    def build_replacement(value: Column) -> Column:
        def add_format_case(fallback: Column, fmt: PiiFormat) -> Column:
            permuted = fmt.permuted(value, FeistelCipher(key, fmt.kind, inverse))
            is_match = when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
            return when(
                is_match, struct(permuted.alias("text"), lit(fmt.kind).alias("kind"))
            ).otherwise(fallback)

        return reduce(
            add_format_case,
            reversed(PII_FORMATS),
            struct(value.alias("text"), lit(None).alias("kind")),
        )

    def apply_replacements(replacements: Column) -> Column:
        kinds = coalesce(array_compact(replacements["kind"]), array())
        new_text = when(
            size(kinds) > 0,
            interleave(split(text, _CANDIDATE_PATTERN), replacements["text"]),
        )
        return struct(
            new_text.otherwise(text).alias("text"),
            size(kinds).alias("n_replaced"),
            kinds.alias("kinds"),
        )

    # Cheap prefilter: most prose contains no digit or @ sign and can skip the full regex.
    candidates = when(
        text.rlike(r"[\d@]"), regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0)
    )
    return let(
        transform(candidates, lambda value: build_replacement(value)),
        apply_replacements,
    )
