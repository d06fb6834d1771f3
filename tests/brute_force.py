"""Brute-force reference implementations of the features and metrics, to verify the Spark jobs.

Feature families with a SQL statement are computed by running it. The rest are computed in Python,
one applicant or loan at a time.
"""

from __future__ import annotations

import operator
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

from riskweave.queries.sql import load_statement
from tests.helpers import run_sql

Table = dict[int, dict]


def _apply_or_null(operation: Callable, first, second):
    try:
        return None if first is None or second is None else operation(first, second)
    except ZeroDivisionError:
        return None


def _aggregate_non_null(summary: Callable, values: Iterable):
    non_null_values = [value for value in values if value is not None]
    return summary(non_null_values) if non_null_values else None


minus, times, over = (
    partial(_apply_or_null, op) for op in (operator.sub, operator.mul, operator.truediv)
)
total, mean, least, most = (
    partial(_aggregate_non_null, agg_func) for agg_func in (sum, fmean, min, max)
)


def count_if(values: Iterable, predicate: Callable) -> int:
    return sum(value is not None and predicate(value) for value in values)


def application(row: dict) -> dict:
    income = row["amt_income_total"]
    credit = row["amt_credit"]
    annuity = row["amt_annuity"]
    age_days, employed_days = (
        days and abs(days) for days in (row["days_birth"], row["days_employed"])
    )
    is_employment_anomaly = row["days_employed"] == 365243
    asset_count = [row["flag_own_car"], row["flag_own_realty"]].count("Y")
    is_graduate = row["name_education_type"] in ("Higher education", "Academic degree")
    return {
        "ratio_debt_to_income": over(credit, income),
        "ratio_annuity_to_income": over(annuity, income),
        "ratio_annuity_to_credit": over(annuity, credit),
        "ratio_price_to_credit": over(row["amt_goods_price"], credit),
        "age_in_years": over(age_days, 365.25),
        "flag_employed_anomaly": int(is_employment_anomaly),
        "years_employed": (
            None if is_employment_anomaly else over(employed_days, 365.25)
        ),
        "ratio_life_employed": (
            0 if is_employment_anomaly else over(employed_days, age_days)
        ),
        "index_wealth_stability": asset_count + is_graduate,
    }


def bureau_loan(row: dict) -> dict:
    credit = row["amt_credit_sum"]
    debt = row["amt_credit_sum_debt"]
    overdue = row["amt_credit_sum_overdue"]
    planned_end = row["days_credit_enddate"]
    return {
        "b_frac_debt_remaining": over(debt, credit),
        "b_amount_paid_or_not_os": minus(credit, debt or 0),
        "b_frac_paid_or_not_os": over(minus(credit, debt or 0), credit),
        "b_frac_debt_remaining_is_overdue": over(overdue, debt),
        "b_frac_total_per_payment": over(row["amt_annuity"], credit),
        "b_tot_scheduled_length": minus(planned_end, row["days_credit"]),
        "b_diff_pred_actual_end_date": minus(row["days_enddate_fact"], planned_end),
        "b_has_current_debt": int((debt or 0) > 0),
        "b_is_currently_overdue": int(
            (overdue or 0) > 0 or (row["credit_day_overdue"] or 0) > 0
        ),
    }


def bureau_applicant(of: dict[str, list]) -> dict:
    status_counts = Counter(of["credit_active"])
    type_counts = Counter(of["credit_type"])
    del status_counts[None], type_counts[None]
    features = {
        "b_total_loans": len(of["sk_id_bureau"]),
        "b_active_loans": status_counts.pop("Active", 0),
        "b_closed_loans": status_counts.pop("Closed", 0),
        "b_other_status_loans": status_counts.total(),
        "b_unique_currencies": len(set(of["credit_currency"]) - {None}),
        "b_credit_card_loans": type_counts.pop("Credit card", 0),
        "b_consumer_loans": type_counts.pop("Consumer credit", 0),
        "b_other_loan_types": type_counts.total(),
        "b_days_since_oldest_app": least(of["days_credit"]),
        "b_count_expected_end_date_future": count_if(
            of["days_credit_enddate"], lambda day: day > 0
        ),
        "b_count_expected_end_date_past": count_if(
            of["days_credit_enddate"], lambda day: day < 0
        ),
        "b_current_active_annuity": total(
            annuity
            for annuity, status in zip(of["amt_annuity"], of["credit_active"])
            if status == "Active"
        ),
    }
    for event, column in ("app", "days_credit"), ("update", "days_credit_update"):
        features[f"b_days_since_latest_{event}"] = most(of[column])
        features[f"b_avg_days_since_{event}"] = mean(of[column])

    # The remaining features are named b_<statistic>_<measure>, so compute every combination.
    measure_columns = {
        "expected_end_date": "days_credit_enddate",
        "actual_end_date": "days_enddate_fact",
        "scheduled_length": "b_tot_scheduled_length",
        "credit_sum": "amt_credit_sum",
        "current_debt": "amt_credit_sum_debt",
        "credit_limit": "amt_credit_sum_limit",
        "annuity": "amt_annuity",
        "current_overdue_amt": "amt_credit_sum_overdue",
        "max_overdue_amt_ever": "amt_credit_max_overdue",
        "days_overdue_current": "credit_day_overdue",
        "prolongations": "cnt_credit_prolong",
    } | {name.removeprefix("b_"): name for name in of if name.startswith("b_")}
    agg_funcs = {"total": total, "avg": mean, "min": least, "earliest": least}
    agg_funcs |= dict.fromkeys(("max", "worst", "latest"), most)
    return features | {
        f"b_{statistic}_{measure}": agg_func(of[column])
        for statistic, agg_func in agg_funcs.items()
        for measure, column in measure_columns.items()
    }


def previous_loan(row: dict) -> dict:
    credit = row["amt_credit"]
    repayment = times(row["amt_annuity"], row["cnt_payment"])
    planned_due_day, last_due_day, termination_day = (
        None if row[name] == 365243 else row[name]
        for name in ("days_last_due_1st_version", "days_last_due", "days_termination")
    )
    awarded_ratio = over(credit, row["amt_application"])
    loan_to_value = over(credit, row["amt_goods_price"])
    return {
        "pa_awarded_credit_diff": minus(row["amt_application"], credit),
        "pa_awarded_credit_ratio": 1 if awarded_ratio is None else awarded_ratio,
        "pa_loan_to_value_ratio": 1 if loan_to_value is None else loan_to_value,
        "pa_total_expected_repayment": repayment,
        "pa_expected_interest_cost": minus(repayment, credit),
        "pa_annuity_to_credit_ratio": over(row["amt_annuity"], credit),
        "pa_days_prolonged": minus(last_due_day, planned_due_day),
        "pa_days_termination_delay": minus(termination_day, last_due_day),
        "pa_years_since_decision": over(
            row["days_decision"] and abs(row["days_decision"]), 365.25
        ),
        "pa_is_rejected_flag": int(row["code_reject_reason"] not in (None, "XAP")),
        "pa_has_down_payment_flag": int((row["amt_down_payment"] or 0) > 0),
    }


def previous_applicant(of: dict[str, list]) -> dict:
    decision_days = of["days_decision"]
    interest_costs = of["pa_expected_interest_cost"]
    rejection_days = [
        day
        for day, is_rejected in zip(decision_days, of["pa_is_rejected_flag"])
        if is_rejected
    ]
    total_requested = total(of["amt_application"])
    total_awarded = total(of["amt_credit"])
    return {
        "pa_days_since_newest_app": most(decision_days),
        "pa_days_since_oldest_app": least(decision_days),
        "pa_count_apps_last_1yr": count_if(decision_days, lambda day: day >= -365),
        "pa_count_rejects_last_1yr": count_if(rejection_days, lambda day: day >= -365),
        "pa_max_days_prolonged": most(of["pa_days_prolonged"]),
        "pa_max_days_termination_delay": most(of["pa_days_termination_delay"]),
        "pa_global_amt_requested": total_requested,
        "pa_global_amt_awarded": total_awarded,
        "pa_global_awarded_to_requested_ratio": over(total_awarded, total_requested),
        "pa_global_expected_interest_cost": total(interest_costs),
        "pa_max_expected_interest_cost": most(interest_costs),
    }


def card(of: dict[str, list]) -> dict:
    def sum_positive_diffs(left_column: str, right_column: str) -> float:
        return sum(
            max(minus(a, b) or 0, 0) for a, b in zip(of[left_column], of[right_column])
        )

    late_fees = sum_positive_diffs("amt_total_receivable", "amt_recivable")
    return {
        "cc_total_sum_repaid": total(of["amt_payment_total_current"]) or 0,
        "cc_total_amount_ever_due": total(of["amt_inst_min_regularity"]) or 0,
        "cc_total_amount_spent": total(of["amt_drawings_current"]) or 0,
        "cc_total_receivable": total(of["amt_recivable"]),
        "cc_total_receivable_principal": total(of["amt_receivable_principal"]),
        "cc_sum_interest_costs": sum_positive_diffs(
            "amt_recivable", "amt_receivable_principal"
        ),
        "cc_sum_late_costs": late_fees,
        "cc_ever_late_fees": int(late_fees > 0 or (most(of["sk_dpd_def"]) or 0) > 0),
    }


def _with_columns(table: Table, derive_columns: Callable) -> Table:
    return {key: row | derive_columns(row) for key, row in table.items()}


def _aggregate_by_key(rows: Iterable[dict], key: str, agg_func: Callable) -> Table:
    groups: dict[int, dict[str, list]] = defaultdict(lambda: defaultdict(list))
    for row in rows:
        for name, value in row.items():
            groups[row[key]][name].append(value)
    return {
        value: {key: value} | agg_func(columns) for value, columns in groups.items()
    }


def _left_join(parent: Table, *children: Table) -> Table:
    for child in children:
        null_row = dict.fromkeys(next(iter(child.values())))
        parent = {key: child.get(key, null_row) | row for key, row in parent.items()}
    return parent


@cache
def relations(data_dir: str) -> dict[str, Table]:
    """Compute every feature table, each as a mapping from key to row."""

    def read_rows(name: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    def index_by_first_column(rows: list[dict]) -> Table:
        return {next(iter(row.values())): row for row in rows}

    def run_statements(names: str) -> list[Table]:
        return [
            index_by_first_column(run_sql(load_statement(name), data_dir).to_pylist())
            for name in names.split()
        ]

    tables = {
        "bureau_loans": _left_join(
            _with_columns(index_by_first_column(read_rows("bureau")), bureau_loan),
            *run_statements("bureau_status_history bureau_loan_status_rates"),
        ),
        "pos": _left_join(
            *run_statements("pos_history_and_latest pos_term_changes pos_delinquency")
        ),
        "instalments": _left_join(
            *run_statements(
                "instalment_schedule_changes instalment_payment_amounts instalment_timeliness"
            )
        ),
        "cards": _left_join(
            *run_statements(
                "card_history_and_delinquency card_limits card_cash_withdrawals"
            ),
            _aggregate_by_key(read_rows("credit_card_balance"), "sk_id_prev", card),
        ),
    }
    tables["bureau_applicants"] = _left_join(
        _aggregate_by_key(
            tables["bureau_loans"].values(), "sk_id_curr", bureau_applicant
        ),
        *run_statements("bureau_history_totals bureau_penalty_summary"),
        *run_statements("bureau_rate_summary bureau_flag_summary"),
    )
    tables["previous_loans"] = _left_join(
        _with_columns(
            index_by_first_column(read_rows("previous_application")), previous_loan
        ),
        *(tables[history] for history in ("pos", "instalments", "cards")),
    )
    tables["previous_applicants"] = _left_join(
        _aggregate_by_key(
            tables["previous_loans"].values(), "sk_id_curr", previous_applicant
        ),
        *run_statements("previous_outcomes applicant_pos_rollup"),
        *run_statements("applicant_instalment_rollup applicant_card_rollup"),
    )
    for source in "train", "test":
        score_stats_sql = load_statement("external_score_stats").replace(
            "_train", f"_{source}"
        )
        tables[f"master_{source}"] = _left_join(
            _with_columns(
                index_by_first_column(read_rows(f"application_{source}")), application
            ),
            index_by_first_column(run_sql(score_stats_sql, data_dir).to_pylist()),
            tables["bureau_applicants"],
            tables["previous_applicants"],
        )
    return tables


def average_precision(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the mean precision, using each positive example's score as the threshold."""
    scores, labels = np.asarray(scores), np.asarray(labels, dtype=bool)
    return fmean(
        [labels[scores >= threshold].mean() for threshold in scores[labels]] or [0.0]
    )


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
