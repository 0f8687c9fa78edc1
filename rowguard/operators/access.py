"""Evaluate row-level access to one table for all principals at once.

Grant holders with identical filters form one *audience*. Rows are matched and aggregated per audience and only
expanded to holders at the end, so a grant shared by many principals is evaluated just once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.hashing import group_digest, row_digest
from rowguard.operators.filter_index import MATCHES, FilterIndex, explode_once
from rowguard.operators.joins import lookup_join, deterministic_id
from rowguard.schemas import TableName
from rowguard.session import materialize_with_total

AUDIENCE = "_audience"
SLOTS = "_slots"

BEFORE, AFTER = 0, 1

# A filter id packs the audience id into the high bits and a small caller-defined integer into the low bits.
_LOW_BITS = 31
_MEMBER_OVERHEAD_BYTES = 64


def _audience_id(filter_id: Column) -> Column:
    return F.shiftright(filter_id, _LOW_BITS)


def _low_bits(filter_id: Column) -> Column:
    return filter_id.bitwiseAND((1 << _LOW_BITS) - 1)


class TableAccess:
    """Evaluates the row filters of many holders on one table, whose schema is taken from `table_df`.

    `grants` has the `holder` column and `condiciones`. An optional integer `slot` distinguishes a holder's filters, so
    callers can tell which ones matched a row. A holder is usually a principal, but can be a single rule.
    """

    def __init__(self, grants: DataFrame, table_df: DataFrame, holder: str = "usuario"):
        slot = F.col("slot") if "slot" in grants.columns else F.lit(0)
        self.holder = holder
        self._like = table_df
        self._grants = grants.select(holder, slot.alias("slot"), "condiciones")

        digests = self._grants.groupBy(holder).agg(
            group_digest(row_digest("slot", "condiciones")).alias("digest")
        )
        audiences = digests.groupBy("digest").agg(
            F.min(holder).alias("first"), F.count("*").alias("n_members")
        )
        members = lookup_join(
            digests,
            audiences.withColumn(AUDIENCE, deterministic_id("digest")),
            ["digest"],
        )
        self._members, self._members_bytes = materialize_with_total(
            members.select(
                holder,
                AUDIENCE,
                "n_members",
                (F.col(holder) == F.col("first")).alias("is_first"),
            ),
            F.octet_length(F.col(holder).cast("string")) + _MEMBER_OVERHEAD_BYTES,
        )

    @classmethod
    def on_table(
        cls, catalog: DataFrame, table: TableName, table_df: DataFrame
    ) -> TableAccess:
        """Create an instance from all active policies on a table."""
        return cls(
            catalog.filter(table.matches()).select("usuario", "condiciones"), table_df
        )

    @classmethod
    def comparing(
        cls,
        before: DataFrame,
        after: DataFrame,
        table_df: DataFrame,
        holder: str = "usuario",
    ) -> TableAccess:
        """Create an instance for comparing two sets of grants with `movements`."""
        old_grants, new_grants = (
            grants.select(holder, "condiciones", F.lit(slot).alias("slot"))
            for slot, grants in ((BEFORE, before), (AFTER, after))
        )
        return cls(old_grants.union(new_grants), table_df, holder)

    @property
    def members(self) -> DataFrame:
        """The holder-to-audience mapping, including holders whose filters match no rows."""
        return self._members.select(self.holder, AUDIENCE)

    def visible(self, df: DataFrame) -> DataFrame:
        """Return each row once per audience that can access it."""
        matched = explode_once(self._by_slot.tag(df), MATCHES, AUDIENCE)
        return matched.withColumn(AUDIENCE, _audience_id(F.col(AUDIENCE))).drop(MATCHES)

    def viewer_sets(self, df: DataFrame) -> DataFrame:
        """Count rows (`n`), grouped by the sorted array of `audiences` that can access them."""
        counts = (
            self._by_slot.tag(df)
            .groupBy(F.sort_array(MATCHES).alias(MATCHES))
            .agg(F.count("*").alias("n"))
        )
        return counts.select(F.transform(MATCHES, _audience_id).alias("audiences"), "n")

    def visible_by_slot(self, df: DataFrame) -> DataFrame:
        """Like `visible`, but add `SLOTS`, the sorted array of slots whose filters match the row."""
        position, audience = F.col("_at"), F.col(AUDIENCE)

        def is_same_audience(offset: int) -> Column:
            return _audience_id(F.get(MATCHES, position + offset)).eqNullSafe(audience)

        def get_next_slots(count: int) -> Column:
            return F.array(
                *(
                    _low_bits(F.get(MATCHES, position + offset))
                    for offset in range(count)
                )
            )

        # Sorting makes an audience's matches adjacent. The usual one or two need no higher-order function.
        slots = (
            F.when(~is_same_audience(1), get_next_slots(1))
            .when(~is_same_audience(2), get_next_slots(2))
            .otherwise(
                F.transform(
                    F.filter(MATCHES, lambda match: _audience_id(match) == audience),
                    _low_bits,
                )
            )
        )
        return (
            self._by_slot.tag(df)
            .withColumn(MATCHES, F.sort_array(MATCHES))
            .select("*", F.posexplode_outer(MATCHES).alias("_at", AUDIENCE))
            .withColumn(AUDIENCE, _audience_id(audience))
            .filter(audience.isNotNull() & ~is_same_audience(-1))
            .withColumn(SLOTS, slots)
            .drop(MATCHES, "_at")
        )

    def movements(self, df: DataFrame) -> DataFrame:
        """Return each row once per audience with access before or after. `movement` is `gained`, `lost` or `kept`."""
        access_change = (
            F.when(F.size(SLOTS) == 2, "kept")
            .when(F.col(SLOTS)[0] == AFTER, "gained")
            .otherwise("lost")
        )
        return (
            self.visible_by_slot(df).withColumn("movement", access_change).drop(SLOTS)
        )

    def with_viewer_count(self, df: DataFrame) -> DataFrame:
        """Add `n_viewers`. Each filter id encodes its audience size, so no shuffle is needed."""
        # Referencing the matches twice keeps them in codegen; a higher-order function would interpret its whole argument.
        n_matches = F.size(MATCHES).cast("bigint")
        n_viewers = F.aggregate(
            MATCHES, n_matches, lambda acc, match: acc + _low_bits(match) - 1
        )
        return (
            self._index("n_members")
            .tag(df)
            .withColumn("n_viewers", n_viewers)
            .drop(MATCHES)
        )

    def to_holders(
        self, audience_df: DataFrame, output_col: str | None = None
    ) -> DataFrame:
        """Repeat each row for every holder in its audience. Set `output_col` if the holder column name is taken."""
        output_col = output_col or self.holder
        if output_col.lower() in map(str.lower, audience_df.columns):
            raise ValueError(
                f"the rows already have a column {output_col!r}; choose another name for the holder"
            )
        members = self.members.withColumnRenamed(self.holder, output_col)
        return lookup_join(
            audience_df, members, [AUDIENCE], lookup_bytes=self._members_bytes
        ).drop(AUDIENCE)

    @cached_property
    def _by_slot(self) -> FilterIndex:
        return self._index("slot")

    def _index(self, low_bits_col: str) -> FilterIndex:
        representatives = self._members.filter("is_first")
        filters = lookup_join(
            self._grants,
            representatives,
            [self.holder],
            lookup_bytes=self._members_bytes,
        )
        filter_id = F.shiftleft(AUDIENCE, _LOW_BITS) + F.col(low_bits_col)
        return FilterIndex.build(
            filters.select(filter_id.alias("filter_id"), "condiciones"), self._like
        )
