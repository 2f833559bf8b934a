"""Column roles of a statement panel.

A panel is a table with many dated records per entity.  Every operator in this
library takes its column names from a :class:`PanelSpec` instead of hard-coding
them, so the same code runs on any entity-by-time table.  ``STATEMENTS`` is the
preset for monthly credit-card statement exports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed codes of the product-segment column D_63, in code order.
SEGMENT_CODES = {"CR": 0, "XZ": 1, "XM": 2, "CO": 3, "CL": 4, "XL": 5}
# Fixed codes of the channel column D_64; a null channel gets -1, which is not
# the same as the text "-1".
CHANNEL_CODES = {"O": 0, "-1": 1, "R": 2, "U": 3}
CHANNEL_NULL_CODE = -1

# Category columns stored as numbers (with export noise), in table order.
NUMERIC_CODE_COLUMNS = (
    "B_30", "B_38", "D_66", "D_68", "D_114", "D_116", "D_117", "D_120", "D_126",
)
# All eleven categorical columns, in table order.
STATEMENT_CATEGORICALS = (
    "B_30", "B_38", "D_63", "D_64", "D_66", "D_68",
    "D_114", "D_116", "D_117", "D_120", "D_126",
)

# The order key packs the statement date (days since 1970) above a 40-bit line
# number, so one bigint orders statements by (date, line) and keeps hash
# aggregation usable for "latest value" aggregates.
LINE_BITS = 40

# Columns that operators add next to the features; never treated as features.
DERIVED = ("seq", "date_rank", "year_month", "fold")


@dataclass(frozen=True)
class PanelSpec:
    """Names and roles of a panel's columns.

    key:        entity column (one customer).
    date:       statement date as ISO text ``YYYY-MM-DD`` or a date column.
    line:       export line number; breaks ties between statements of one date.
    categorical: category columns, in table order.
    text_codes: fixed code tables for text categories, with the code of null.
    fill_markers: substrings marking measures whose nulls mean zero.
    split:      name of the column that tells the populations apart.
    """

    key: str = "customer_ID"
    date: str = "S_2"
    line: str = "line_no"
    categorical: tuple = STATEMENT_CATEGORICALS
    text_codes: dict = field(
        default_factory=lambda: {
            "D_63": (SEGMENT_CODES, None),
            "D_64": (CHANNEL_CODES, CHANNEL_NULL_CODE),
        }
    )
    fill_markers: tuple = ("S_", "P_")
    split: str = "split"
    target: str = "target"

    # ----- column roles -------------------------------------------------
    def bookkeeping(self) -> set:
        """Identity columns and the columns operators derive from them."""
        return {self.key, self.date, self.line, self.split, self.target, *DERIVED}

    def features(self, columns) -> list:
        """Feature columns (numeric and categorical) in table order."""
        skip = self.bookkeeping()
        return [c for c in columns if c not in skip]

    def numeric(self, columns) -> list:
        """Numeric measures: every feature that is not categorical, in table order."""
        cats = set(self.categorical)
        return [c for c in self.features(columns) if c not in cats]

    def numeric_codes(self, columns) -> list:
        """Categorical columns stored as numbers (everything but the text codes)."""
        present = set(columns)
        return [c for c in self.categorical if c in present and c not in self.text_codes]

    def categoricals(self, columns) -> list:
        present = set(columns)
        return [c for c in self.categorical if c in present]

    def denoised(self, columns) -> list:
        """Columns that denoising floors: all features except the text codes."""
        return [c for c in self.features(columns) if c not in self.text_codes]

    def zero_filled(self, columns) -> list:
        """Numeric measures whose missing values mean zero (spend and payment)."""
        return [
            c for c in self.numeric(columns)
            if c != self.date and any(m in c for m in self.fill_markers)
        ]

    # ----- ordering -----------------------------------------------------
    def day(self) -> Column:
        """Days since 1970 of the statement date."""
        return F.unix_date(F.to_date(F.col(self.date)))

    def order_key(self) -> Column:
        """One bigint that orders statements by (date, line).

        Line numbers must stay below 2^40; a larger one stops the job rather
        than silently misordering statements.
        """
        line = F.col(self.line)
        packed = F.shiftleft(self.day().cast("long"), LINE_BITS) + line
        return F.when(
            (line < 0) | (line >= F.lit(1 << LINE_BITS)),
            F.raise_error(F.lit(f"{self.line} outside [0, 2^{LINE_BITS})")),
        ).otherwise(packed)

    def with_order_key(self, df: DataFrame, name: str = "seq") -> DataFrame:
        return df.withColumn(name, self.order_key())


STATEMENTS = PanelSpec()
