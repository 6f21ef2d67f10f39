-- The conditions of the readmission programme.
SELECT * FROM (VALUES
    ('AMI', 'Acute Myocardial Infarction'),
    ('COPD', 'Chronic Obstructive Pulmonary Disease'),
    ('HF', 'Heart Failure'),
    ('PN', 'Pneumonia'),
    ('CABG', 'Coronary Artery Bypass Graft Surgery'),
    ('THA/TKA', 'Total Hip and/or Total Knee Arthroplasty'),
    ('HIP-KNEE', 'Total Hip and/or Total Knee Arthroplasty')
) conditions(condition_code, condition_name)
