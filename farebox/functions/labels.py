"""Map codes to labels and ranks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.layouts import TAXI_SERVICES


def service_rank(column: str) -> Column:
    """Rank the taxi services by precedence, so that yellow sorts before green."""
    return F.array_position(F.lit(list(TAXI_SERVICES)), F.col(column))


def base_label(column: str) -> Column:
    """Derive a dispatching base's label from the number after its first character: ``B00021`` becomes ``s/015``.

    The prefix is ``s/`` for multiples of 7, ``a/`` for other multiples of 3 and ``e/`` otherwise. It is followed by
    the number in hexadecimal, zero-padded to at least three digits. The label is null unless there are 1 to 18 digits.
    """
    digits = F.regexp_extract(column, r"(?s)\A. *(\d{1,18}) *\z", 1)
    number = F.nullif(digits, F.lit("")).cast("bigint")
    prefix = F.when(number % 7 == 0, "s/").when(number % 3 == 0, "a/").otherwise("e/")
    hex_digits = F.lower(F.hex(number))
    return F.concat(prefix, F.repeat(F.lit("0"), 3 - F.length(hex_digits)), hex_digits)


def map_code_to_name(column: str, names_by_code: Mapping[str, str]) -> Column:
    """Map a code to its name, falling back to the code itself if it is unmapped."""
    lookup = F.create_map(
        *[F.lit(text) for entry in names_by_code.items() for text in entry]
    )
    return F.coalesce(F.try_element_at(lookup, column), column)
