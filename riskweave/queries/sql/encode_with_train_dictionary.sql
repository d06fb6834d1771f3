-- New applications' categories as the codes learned on train.
WITH coded AS (
    SELECT sk_id_curr,
           feature,
           code,
           (count(value) OVER applicant - count(code) OVER applicant)::INTEGER AS unseen_values
    FROM {category_cells} LEFT JOIN {category_dictionary} USING (feature, value)
    WHERE source = 'test'
    WINDOW applicant AS (PARTITION BY sk_id_curr)
)
SELECT * EXCLUDE (unseen_values), unseen_values
FROM coded PIVOT (max(code) FOR feature IN (
    'name_contract_type', 'name_income_type', 'name_education_type', 'name_family_status',
    'name_housing_type', 'name_sales_channel', 'occupation_type', 'employer_type',
    'weekday_applied', 'upkeep_fund_mode', 'house_kind_mode', 'wall_material_mode'))
