-- One row per current application and category column.
SELECT source, sk_id_curr, feature, value
FROM (SELECT 'train' AS source, * FROM application_train
      UNION ALL BY NAME
      SELECT 'test' AS source, * FROM application_test)
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    name_contract_type, name_income_type, name_education_type, name_family_status,
    name_housing_type, name_sales_channel, occupation_type, employer_type, weekday_applied,
    upkeep_fund_mode, house_kind_mode, wall_material_mode))
