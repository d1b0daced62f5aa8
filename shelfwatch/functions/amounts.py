"""Pack-size texts as comparable amounts."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAMS, MILLILITRES, PIECES = "g", "ml", "pc"

#: Unit, what one of it is in the base unit, and how texts write it.  A dot stands for any character.
UNITS = [
    (GRAMS, "1", "g|gm|gram|grams"),
    (GRAMS, "1000", "kg|k.g"),
    (GRAMS, "28.35", "oz"),
    (MILLILITRES, "1", "ml"),
    (MILLILITRES, "1000", "l|ltr|ltr.|litre|litres|liter|liters"),
    (PIECES, "1", "pc|pcs|ps|pic|pics|pes|piece|pieces|pack|packs|sachet|sachets"),
]
_DIGITS = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
_PLAIN_DIGITS = "".join(str(unicodedata.decimal(c)) for c in _DIGITS)


def pack_amount(grammage: Column) -> Column:
    """Struct of ``amount`` (decimal(18,4)) and ``unit`` of a pack-size text such as ``1 KG`` or ``1000 gm``.

    The text must be one number and one unit; case, white space and the digits' script
    don't matter.  Both fields are null for anything else, such as ``2+1 pcs``, and for
    amounts that don't fit the type.
    """
    plain = F.translate(F.regexp_replace(F.lower(grammage), r"(?U)\s+", ""), "".join(_DIGITS), _PLAIN_DIGITS)
    amount = unit = F.lit(None)
    for base, factor, names in reversed(UNITS):
        matches = plain.rlike(rf"(?s)^[0-9]+(\.[0-9]+)?(?:{names})\z")
        # Fifteen decimals decide the rounding to four, and keep the product exact.
        number = F.regexp_extract(plain, r"^[0-9]+(?:\.[0-9]{1,15})?", 0).try_cast("decimal(30,15)")
        amount = F.when(matches, F.round(number * F.lit(factor).cast("decimal(6,2)"), 4).try_cast("decimal(18,4)")).otherwise(amount)
        unit = F.when(matches, F.lit(base)).otherwise(unit)
    return F.struct(amount.alias("amount"), F.when(amount.isNotNull(), unit).alias("unit"))


def with_amount(df, grammage: str = "grammage"):
    """Add ``amount`` and ``unit`` of the pack-size column."""
    return df.withColumn("_size", pack_amount(F.col(grammage))).select("*", "_size.amount", "_size.unit").drop("_size")
