"""Staging models, the movements fact table and the five reporting models built on it.

Each model is defined once, in Spark SQL, with `{name}` placeholders for its input relations. The
functions below run that SQL on DataFrames, and `views` publishes the same SQL as catalog views.

Counts are of records, not trains. Ties are broken by the lowest key, so results are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from string import Formatter, Template

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.reports import LATE, has_status

RECENT_DAYS = 3

# The movement fields included in the fact table.
REPORTED_FIELDS = (
    "event_type",
    "actual_timestamp",
    "event_source",
    "train_id",
    "variation_status",
    "toc_id",
)


@dataclass(frozen=True)
class Model:
    """A named SQL template in one layer. `$recent_start` is the start date of the lookback window."""

    layer: str
    name: str
    template: str

    @property
    def view(self) -> str:
        """The qualified name of the model's published view."""
        return f"{self.layer}.{self.name}"

    @property
    def inputs(self) -> list[str]:
        """The sorted names of the upstream tables and models."""
        return sorted(
            {name for _, name, _, _ in Formatter().parse(self.template) if name}
        )

    @property
    def is_recent(self) -> bool:
        """Whether the model is restricted to the lookback window."""
        return "recent_start" in Template(self.template).get_identifiers()

    def sql(self, today: date | None = None) -> str:
        """Render the query for the given date, or for `current_date()` if `today` is None."""
        return Template(self.template).substitute(recent_start=recent_start(today))

    def apply(self, today: date | None = None, **relations: DataFrame) -> DataFrame:
        """Run the model with the given DataFrames as its input relations."""
        spark = next(iter(relations.values())).sparkSession
        # spark.sql drops its temporary views afterwards, which uncaches any DataFrame with the same
        # plan. The no-op filter changes the plan, so the caller's cached DataFrames stay cached.
        views = {name: df.filter(F.lit(True)) for name, df in relations.items()}
        return spark.sql(self.sql(today), **views)


STG_MOVEMENTS = Model(
    "staging",
    "stg_movements",
    """
    SELECT event_type, actual_timestamp AS actual_timestamp_utc, event_source, train_id,
           variation_status, toc_id
    FROM {movements}
    """,
)

STG_OPERATING_COMPANIES = Model(
    "staging",
    "stg_operating_companies",
    "SELECT toc_id, company_name FROM {operating_companies}",
)

# No join hint: Spark broadcasts the company lookup table while its size is below the broadcast
# threshold. Above that it uses a shuffle join, and adaptive query execution splits skewed partitions.
FCT_MOVEMENTS = Model(
    "reporting",
    "fct_movements",
    """
    SELECT movement.*, company.company_name
    FROM {stg_movements} AS movement
    LEFT JOIN {stg_operating_companies} AS company ON movement.toc_id = company.toc_id
    """,
)

TOP_OFF_ROUTE_TRAIN = Model(
    "reporting",
    "top_off_route_train",
    """
    SELECT train_id, count(*) AS record_count
    FROM {fct_movements}
    WHERE variation_status = 'OFF ROUTE'
    GROUP BY train_id
    ORDER BY record_count DESC, train_id NULLS LAST
    LIMIT 1
    """,
)


def _build_top_company_model(name: str, status: str, count_column: str) -> Model:
    return Model(
        "reporting",
        name,
        f"""
        SELECT company_name, variation_status, count(*) AS {count_column}
        FROM {{fct_movements}}
        WHERE variation_status = '{status}' AND actual_timestamp_utc >= $recent_start
        GROUP BY company_name, variation_status
        ORDER BY {count_column} DESC, company_name NULLS LAST
        LIMIT 1
        """,
    )


TOP_LATE_COMPANY = _build_top_company_model(
    "top_late_company", "LATE", "number_of_records"
)
TOP_ON_TIME_COMPANY = _build_top_company_model(
    "top_on_time_company", "ON TIME", "record_count"
)

NEVER_LATE_OR_OFF_ROUTE = Model(
    "reporting",
    "never_late_or_off_route",
    """
    SELECT train_id, company_name
    FROM {fct_movements}
    GROUP BY train_id, company_name
    HAVING NOT bool_or(variation_status IS NULL OR variation_status IN ('LATE', 'OFF ROUTE'))
    """,
)

PEAK_LATE_HOUR_PER_DAY = Model(
    "reporting",
    "peak_late_hour_per_day",
    """
    SELECT to_date(hour_start) AS actual_date,
           date_format(min_by(hour_start, struct(-records, hour_start)), 'HH:mm:ss') AS actual_hour,
           variation_status,
           max(records) AS record_count
    FROM (
        SELECT date_trunc('HOUR', actual_timestamp_utc) AS hour_start, variation_status,
               count(*) AS records
        FROM {fct_movements}
        WHERE variation_status = 'LATE'
        GROUP BY hour_start, variation_status
    )
    GROUP BY actual_date, variation_status
    """,
)

# In dependency order: each model comes after its inputs.
MODELS = (
    STG_MOVEMENTS,
    STG_OPERATING_COMPANIES,
    FCT_MOVEMENTS,
    TOP_OFF_ROUTE_TRAIN,
    TOP_LATE_COMPANY,
    TOP_ON_TIME_COMPANY,
    NEVER_LATE_OR_OFF_ROUTE,
    PEAK_LATE_HOUR_PER_DAY,
)


def stage_movements(movements: DataFrame) -> DataFrame:
    """Select the six movement columns used in reporting, without filtering or cleaning."""
    return STG_MOVEMENTS.apply(movements=movements)


def stage_companies(companies: DataFrame) -> DataFrame:
    """Select each company's id and name, without deduplicating."""
    return STG_OPERATING_COMPANIES.apply(operating_companies=companies)


def with_company_name(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `company_name` to a batch or streaming DataFrame with a left join on `toc_id`.

    Duplicate ids in `companies` cause fan-out, so an id that is listed twice is double-counted.
    Rows with an unmatched or null id are returned once, with a null name.
    """
    return FCT_MOVEMENTS.apply(stg_movements=df, stg_operating_companies=companies)


def build_fact(movements: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the fact table by joining staged movements to their operating company names."""
    return with_company_name(stage_movements(movements), stage_companies(companies))


def top_off_route_train(fact: DataFrame) -> DataFrame:
    """Return the train with the most off-route records over all history."""
    return TOP_OFF_ROUTE_TRAIN.apply(fct_movements=fact)


def top_late_company(fact: DataFrame, today: date | None = None) -> DataFrame:
    """Return the company with the most late records in the lookback window.

    Unmatched ids are grouped and ranked as a single null company.
    """
    return TOP_LATE_COMPANY.apply(today, fct_movements=fact)


def top_on_time_company(fact: DataFrame, today: date | None = None) -> DataFrame:
    """Return the company with the most on-time records in the lookback window."""
    return TOP_ON_TIME_COMPANY.apply(today, fct_movements=fact)


def never_late_or_off_route(fact: DataFrame) -> DataFrame:
    """Return the trains, per company, that were never late or off route.

    A null status could be either, so trains with any null status are excluded.
    """
    return NEVER_LATE_OR_OFF_ROUTE.apply(fct_movements=fact)


def peak_late_hour_per_day(fact: DataFrame) -> DataFrame:
    """Return the UTC hour with the most late records for each date."""
    return PEAK_LATE_HOUR_PER_DAY.apply(fct_movements=fact)


def filter_recent_days(
    movements: DataFrame, today: date | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Filter to movements dated `days` before today or later, pruning earlier `dt` partitions."""
    start_date = F.expr(recent_start(today, days))
    return movements.filter(
        (F.col("dt") >= start_date.cast("string"))
        & (F.col("actual_timestamp") >= start_date)
    )


def get_recent_records(
    movements: DataFrame,
    companies: DataFrame,
    status: str = LATE,
    today: date | None = None,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return recent fact rows with the given status, as a drill-down for the top-company models."""
    return build_fact(filter_recent_days(movements, today, days), companies).filter(
        has_status(status)
    )


def recent_start(today: date | None, days: int = RECENT_DAYS) -> str:
    """Return SQL for the lookback window's start date. The window has no upper bound, so future dates count."""
    today_sql = f"DATE '{today:%Y-%m-%d}'" if today else "current_date()"
    return f"date_sub({today_sql}, {days:d})"
