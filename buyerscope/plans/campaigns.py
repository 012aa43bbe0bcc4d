"""Groups for campaigns whose effect is to be measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.operators.ordered import asc, number_rows
from buyerscope.plans import rfm
from buyerscope.sources.tables import ShopTables


def campaign_groups(t: ShopTables, control_pct: int = 10, as_of: str = rfm.AS_OF, seed: str = "campaign") -> DataFrame:
    """Draw a control group of ``control_pct`` percent from the people of every RFM cell.

    People are put in the order of a digest of ``seed`` and their id, which is as good as a
    shuffled deck but the same on every run, and each cell's first ones are its control group.
    The share is exact, rounded half up. A new seed draws new groups.
    """
    people = rfm.scored_people(t, as_of).where("customer_unique_id is not null").select("customer_unique_id", "rfm_cell", "customer_segment")
    dealt = people.withColumn("card", F.sha2(F.concat_ws(":", F.lit(seed), "customer_unique_id"), 256))
    rows = number_rows(dealt, [asc("rfm_cell"), asc("card"), asc("customer_unique_id")], "row")
    cells = rows.groupBy("rfm_cell").agg(F.min("row").alias("first"), F.floor((F.count(F.lit(1)) * control_pct + 50) / 100).alias("controls"))
    control = F.col("row") - F.col("first") < F.col("controls")
    return rows.join(cells, "rfm_cell").select(
        "customer_unique_id", "rfm_cell", "customer_segment", F.when(control, "control").otherwise("campaign").alias("campaign_group")
    )
