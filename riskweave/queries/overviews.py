"""Overview columns that queries return from wide output tables: a few from each feature group."""

from riskweave.keys import TARGET

MASTER_TRAIN_COLUMNS = """
    sk_id_curr target name_contract_type code_gender amt_income_total amt_credit employer_type
    days_employed ext_source_1 unsafe_state_mode ratio_debt_to_income ratio_annuity_to_income
    ratio_annuity_to_credit ratio_price_to_credit age_in_years flag_employed_anomaly years_employed
    ratio_life_employed ext_sources_null_count ext_sources_mean ext_sources_min ext_sources_max
    ext_sources_variance index_wealth_stability b_total_loans b_unique_currencies
    b_days_since_latest_app b_total_current_debt b_total_days_overdue_current
    b_avg_frac_debt_remaining bb_total_months_tracked bb_total_recent_penalty_score
    bb_avg_frac_mon_in_dpd_last_6m bb_any_balance_history_available pa_total_prev_apps
    pa_most_recent_app_status pa_count_rejects_last_1yr pa_global_awarded_to_requested_ratio
    pos_global_sum_dpd pos_global_recency_penalty_score pos_any_term_change_ever
    inst_global_total_installments inst_global_payment_ratio inst_global_max_version_changes
    cc_global_max_utilization cc_global_worst_dpd_penalty cc_global_total_spent
""".split()

MASTER_TEST_COLUMNS = [name for name in MASTER_TRAIN_COLUMNS if name != TARGET]

BUREAU_APPLICANT_COLUMNS = """
    sk_id_curr b_total_loans b_active_loans b_other_status_loans b_unique_currencies
    b_credit_card_loans b_days_since_latest_app b_avg_days_since_update
    b_count_expected_end_date_future b_latest_actual_end_date b_total_scheduled_length
    b_avg_diff_pred_actual_end_date b_total_credit_sum b_total_current_debt b_max_credit_limit
    b_current_active_annuity b_avg_amount_paid_or_not_os b_total_current_overdue_amt
    b_worst_max_overdue_amt_ever b_total_days_overdue_current b_avg_prolongations
    b_avg_frac_debt_remaining b_max_frac_paid_or_not_os b_max_frac_debt_remaining_is_overdue
    b_avg_frac_total_per_payment bb_total_months_tracked bb_most_recent_balance_month
    bb_avg_history_span bb_total_mon_closed bb_total_mon_in_dpd bb_total_mon_in_dpd_last_12m
    bb_worst_dpd_level_ever bb_worst_dpd_penalty_score bb_total_dpd_penalty_score
    bb_worst_recent_penalty_score bb_total_recent_penalty_score bb_avg_frac_mon_in_dpd
    bb_avg_frac_mon_in_dpd_last_6m bb_avg_frac_mon_clean bb_max_frac_mon_in_dpd_30_plus
    bb_max_frac_mon_unknown b_any_current_debt b_count_loans_currently_overdue bb_any_historical_dpd
    bb_count_loans_with_historical_dpd bb_count_loans_severe_default
    bb_any_balance_history_available
""".split()

PREVIOUS_LOAN_COLUMNS = """
    sk_id_prev sk_id_curr name_contract_status code_reject_reason days_decision amt_application
    amt_credit days_last_due purpose_note pos_cash_total_records pos_latest_contract_status
    pos_latest_instalments_future pos_cnt_instalment_mean pos_count_term_change pos_loan_sum_dpd
    pos_loan_dpd_severity_score pos_past_due_last_12m_flag pos_loan_dpd_recency_penalty_score
    inst_is_credit_card inst_num_version_changes inst_total_installments inst_total_paid_amount
    inst_total_amount_outstanding inst_avg_payment_ratio inst_num_underpayments
    inst_num_late_payments inst_max_days_late inst_avg_days_early cc_credit_length_months
    cc_dpd_penalty_score cc_current_status cc_num_limit_changes cc_flag_limit_increase_ever
    cc_max_utilization cc_flag_atm_draw_ever cc_frac_atm_draws cc_total_amount_spent
    cc_sum_late_costs cc_ever_late_fees pa_awarded_credit_ratio pa_loan_to_value_ratio
    pa_expected_interest_cost pa_days_prolonged pa_years_since_decision pa_is_rejected_flag
    pa_has_down_payment_flag
""".split()

APPLICATION_COLUMNS = """
    sk_id_curr target name_contract_type code_gender amt_income_total amt_credit employer_type
    days_employed ext_source_1 unsafe_state_mode
""".split()

DOWNCAST_APPLICATION_COLUMNS = """
    sk_id_curr target name_contract_type code_gender flag_own_car flag_own_realty cnt_children
    cnt_fam_members amt_income_total amt_credit amt_annuity amt_goods_price name_education_type
    occupation_type employer_type hour_applied days_birth days_employed days_at_address
    days_since_id_issue days_since_phone_change car_age_years region_population_relative
    region_rating_client region_rating_client_with_city ext_source_1 ext_source_2 ext_source_3
    flag_mobil flag_emp_phone flag_phone flag_email reg_region_not_live_region
    live_region_not_work_region reg_city_not_work_city live_city_not_work_city flats_avg
    wall_material_mode total_area_mode unsafe_state_mode obs_30_cnt_social_circle flag_document_2
    flag_document_3 flag_document_21 cnt_enquiries_year
""".split()

MODEL_MATRIX_COLUMNS = """
    source sk_id_curr target name_contract_type code_gender flag_own_car flag_own_realty
    amt_income_total amt_credit name_income_type name_education_type name_family_status
    name_housing_type name_sales_channel occupation_type employer_type weekday_applied days_employed
    ext_source_1 flag_email reg_city_not_work_city upkeep_fund_mode house_kind_mode
    wall_material_mode unsafe_state_mode ratio_debt_to_income flag_employed_anomaly
    ext_sources_null_count ext_sources_mean b_total_loans b_total_current_debt
    b_total_days_overdue_current bb_total_months_tracked bb_worst_dpd_level_ever
    b_count_loans_with_debt bb_any_balance_history_available pa_total_prev_apps pa_count_rejected
    pa_most_recent_app_status pa_most_recent_app_was_rejected pos_global_sum_dpd
    pos_any_term_change_ever inst_global_total_installments inst_global_max_version_changes
    cc_global_max_utilization cc_global_worst_dpd_penalty
""".split()
