"""Package size parsing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

# Conversion factors from the product catalogue's volume units to litres.
LITRES_PER_UNIT = {"Liter": Decimal("1"), "cm3": Decimal("0.001")}


def parse_litres(package: Column) -> Column:
    """Parse a leading volume, as in `1.5 Liter` or `354 cm3 can`, into litres. Return null for invalid input."""
    volumes = [
        regexp_extract(
            package, rf"\A(\d{{1,6}}(?:\.\d{{1,3}})?) *(?i:{unit})(?: |\z)", 1
        ).try_cast("decimal(9,3)")
        * lit(factor)
        for unit, factor in LITRES_PER_UNIT.items()
    ]
    return coalesce(*volumes).cast("decimal(12,6)")
