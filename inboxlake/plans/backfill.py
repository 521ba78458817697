"""Repair of the model tables: add what incremental refreshes left out.

A refresh only sees records newer than its mark. Late, tied, older and undated records
stay in the raw tables. A backfill finds them by their content keys, whatever their
time, and appends them as a run of its own. Rows that are already there stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlake.plans.models import (
    ALL_MODELS,
    CAMPAIGN_MODELS,
    EMAIL_ACTIVITY,
    RUN_COLUMN,
    Model,
    build_model,
    campaign_wide,
    model_from_wide,
    read_model,
    run_together,
    write_run,
)
from inboxlake.runtime import table_path
from inboxlake.sources.tables import stored


def backfill_tables(campaign_parsed: DataFrame, activity_parsed: DataFrame, root: str, run_id: str,
                    on_table_written: Callable[[str], None] | None = None) -> DataFrame:
    """Append every missing raw row and dimension object to the eight tables under ``root``.

    Returns ``(table_name, rows_before, rows_added, rows_missing)``. ``rows_missing`` counts
    the keys of a full build that the table still lacks afterwards, which is always 0.
    Each table gets its rows as the partition ``run_id``, and a run ignores its own
    partition when it looks for what is missing. A run that failed between two tables is
    therefore repeated with the same ``run_id``, and ends as if it had not failed.
    """
    spark = campaign_parsed.sparkSession
    wide = stored(campaign_wide(campaign_parsed), "backfill-campaigns")
    events = stored(build_model(activity_parsed, EMAIL_ACTIVITY), "backfill-activity")
    whole = {m.name: model_from_wide(wide, m) for m in CAMPAIGN_MODELS} | {EMAIL_ACTIVITY.name: events}

    def append(model: Model) -> None:
        held = read_model(spark, root, model, with_run=True).where(F.col(RUN_COLUMN) != run_id).select(model.key)
        write_run(whole[model.name].join(held, model.key, "left_anti").select(*model.column_names),
                  table_path(root, model.name), run_id)
        if on_table_written is not None:
            on_table_written(model.name)

    run_together([lambda m=m: append(m) for m in ALL_MODELS])
    out = None
    for model in ALL_MODELS:
        now = read_model(spark, root, model, with_run=True)
        own = F.col(RUN_COLUMN) == run_id
        counts = now.agg(F.count(F.when(~own, 1)).alias("rows_before"), F.count(F.when(own, 1)).alias("rows_added"))
        missing = whole[model.name].select(model.key).distinct().join(now, model.key, "left_anti") \
            .agg(F.count(F.lit(1)).alias("rows_missing"))
        # One row on either side.
        row = counts.join(missing).select(F.lit(model.name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out
