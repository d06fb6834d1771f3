-- The id of every current application, labelled or not.
SELECT 'train' AS source, sk_id_curr FROM application_train
UNION ALL
SELECT 'test', sk_id_curr FROM application_test
