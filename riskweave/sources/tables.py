"""A lender's eight raw tables, and the column types that the feature jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskweave.functions.sql_text import quoted
from riskweave.keys import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    PREVIOUS_LOAN_ID,
    SOURCE,
    TARGET,
)
from riskweave.operators.rollup import prefilter, union_with_label
from riskweave.runtime import checkpoint, map_concurrently


def _build_type_map(bigint: str, double: str = "", string: str = "") -> dict[str, str]:
    columns_by_type = {"bigint": bigint, "double": double, "string": string}
    return {
        name: data_type
        for data_type, names in columns_by_type.items()
        for name in names.split()
    }


_APPLICATION_TYPES = _build_type_map(
    bigint="sk_id_curr target days_birth days_employed",
    double="""amt_income_total amt_credit amt_annuity amt_goods_price
        ext_source_1 ext_source_2 ext_source_3""",
    string="code_gender flag_own_car flag_own_realty name_education_type",
)

# Expected types of the feature input columns. Other columns pass through without casting.
COLUMN_TYPES = {
    "application_train": _APPLICATION_TYPES,
    "application_test": _APPLICATION_TYPES,
    "bureau": _build_type_map(
        bigint="""sk_id_bureau sk_id_curr days_credit days_credit_update credit_day_overdue
            cnt_credit_prolong""",
        double="""days_credit_enddate days_enddate_fact amt_credit_sum amt_credit_sum_debt
            amt_credit_sum_limit amt_credit_sum_overdue amt_credit_max_overdue amt_annuity""",
        string="credit_active credit_currency credit_type",
    ),
    "bureau_balance": _build_type_map(
        bigint="sk_id_bureau months_balance", string="status"
    ),
    "previous_application": _build_type_map(
        bigint="sk_id_prev sk_id_curr days_decision",
        double="""amt_application amt_credit amt_goods_price amt_annuity amt_down_payment
            cnt_payment days_last_due_1st_version days_last_due days_termination""",
        string="name_contract_status code_reject_reason",
    ),
    "pos_cash_balance": _build_type_map(
        bigint="sk_id_prev sk_id_curr months_balance sk_dpd sk_dpd_def",
        double="cnt_instalment cnt_instalment_future",
        string="name_contract_status",
    ),
    "installments_payments": _build_type_map(
        bigint="sk_id_prev sk_id_curr num_instalment_number",
        double="""num_instalment_version days_instalment days_entry_payment amt_instalment
            amt_payment""",
    ),
    "credit_card_balance": _build_type_map(
        bigint="sk_id_prev sk_id_curr months_balance sk_dpd sk_dpd_def",
        double="""amt_balance amt_credit_limit_actual amt_drawings_current
            amt_inst_min_regularity amt_payment_total_current amt_receivable_principal
            amt_recivable amt_total_receivable cnt_drawings_atm_current""",
        string="name_contract_status",
    ),
}

TABLE_NAMES = tuple(COLUMN_TYPES)

# The primary key of each loan table, and the parent loan table of each history table.
LOAN_KEYS = {"bureau": BUREAU_LOAN_ID, "previous_application": PREVIOUS_LOAN_ID}
HISTORY_PARENT_TABLES = {
    "bureau_balance": "bureau",
    "pos_cash_balance": "previous_application",
    "installments_payments": "previous_application",
    "credit_card_balance": "previous_application",
}


def conform_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Lowercase the column names and cast columns whose type differs from ``column_types``.

    Inferred schemas need this: whole amounts are inferred as integers, empty columns as strings.
    """
    if any(name != name.lower() for name in df.columns):
        df = df.toDF(*(name.lower() for name in df.columns))
    casts = {
        name: col(name).cast(column_types[name])
        for name, data_type in df.dtypes
        if column_types.get(name, data_type) != data_type
    }
    return df.withColumns(casts) if casts else df


class RawTables(Mapping[str, DataFrame]):
    """Raw tables keyed by name. Each is loaded lazily, so a job opens only the tables it reads.

    Any name outside the eight standard tables is treated as an additional application table.
    """

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            column_types = COLUMN_TYPES.get(name, _APPLICATION_TYPES)
            self._opened[name] = conform_schema(self._open_table(name), column_types)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def replacing(self, **overrides: DataFrame) -> RawTables:
        """Return a copy with the given tables replaced."""
        return RawTables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def narrowed_to(self, applicants: DataFrame) -> RawTables:
        """Prefilter the loan and history tables to the given applicant ids.

        All of their history is retained. Other rows may remain, but few if the id set is small.
        """
        applicant_count = applicants.count()

        def prefilter_loans_and_histories(parent: str) -> dict[str, DataFrame]:
            loans = prefilter(self[parent], applicants, applicant_count)
            loan_ids = checkpoint(loans.select(LOAN_KEYS[parent]))
            loan_count = loan_ids.count()
            children = (
                name
                for name in HISTORY_PARENT_TABLES
                if HISTORY_PARENT_TABLES[name] == parent
            )
            return {parent: loans} | {
                name: prefilter(self[name], loan_ids, loan_count) for name in children
            }

        bureau_tables, previous_tables = map_concurrently(
            self.spark, prefilter_loans_and_histories, LOAN_KEYS
        )
        return self.replacing(**bureau_tables, **previous_tables)

    def applications(self) -> DataFrame:
        """Union the train and test applications, tagged with a ``source`` column."""
        return union_train_test(self["application_train"], self["application_test"])

    def applicants(self) -> DataFrame:
        """Return the ``source`` and id of every current application."""
        ids_by_split = {
            split: self[f"application_{split}"].select(APPLICANT_ID)
            for split in ("train", "test")
        }
        return union_with_label(ids_by_split, SOURCE)


def read_tables(spark: SparkSession, data_dir: object) -> RawTables:
    """Read raw tables from ``<data_dir>/<name>.parquet``, each a file or a directory of files."""
    return RawTables(
        spark, lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    )


def read_table(spark: SparkSession, data_dir: object, name: str) -> DataFrame:
    return read_tables(spark, data_dir)[name]


def align_to_train_schema(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Reorder and cast test columns to the train schema. Column sets may differ only by the label."""
    expected_columns = [name for name in train_df.columns if name != TARGET]
    mismatched_columns = sorted(set(expected_columns) ^ set(test_df.columns))
    if mismatched_columns:
        raise ValueError(
            f"Train and test may differ only by {TARGET}, not by {mismatched_columns}"
        )
    if test_df.columns != expected_columns:
        test_df = test_df.selectExpr(*map(quoted, expected_columns))
    return conform_schema(test_df, dict(train_df.dtypes))


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test rows, tagged with a ``source`` column."""
    return train_df.select(lit("train").alias(SOURCE), "*").unionByName(
        align_to_train_schema(test_df, train_df).select(lit("test").alias(SOURCE), "*"),
        allowMissingColumns=True,
    )
