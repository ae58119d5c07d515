-- The pharmacy register as text, tagged with its source system and file name.
SELECT client_id, nom_complet, naissance, cin, ville_naissance, adresse, sexe, telephone,
       'pharmacy' AS source_system, 'pharmacy_patients.parquet' AS source_file
FROM pharmacy_patients
