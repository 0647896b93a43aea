FROM (
    VALUES ('inpatient', 9201), ('emergency', 9203), ('urgent', 9203), ('urgentcare', 9203),
           ('ambulatory', 9202), ('wellness', 9202), ('outpatient', 9202)
) AS settings(encounter_class, setting)
