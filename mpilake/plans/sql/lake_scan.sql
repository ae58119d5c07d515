-- The purchases and visits as stored, each row with the name of its table.
SELECT *, 'pharmacy_purchases' AS table_name FROM pharmacy_purchases
UNION ALL BY NAME
SELECT *, 'clinic_visits' AS table_name FROM clinic_visits
