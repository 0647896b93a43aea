"""Hard-coded OMOP concept ids that the build uses without a vocabulary lookup."""

UNMAPPED = 0

MALE = 8507
FEMALE = 8532
PERSON_GENDERS = {"M": MALE, "MALE": MALE, "F": FEMALE, "FEMALE": FEMALE}
PROVIDER_GENDERS = {"M": MALE, "F": FEMALE}
RACES = {"WHITE": 8527, "BLACK": 8516, "ASIAN": 8515, "NATIVE": 8657}
ETHNICITIES = {"HISPANIC": 38003563, "NONHISPANIC": 38003564}

VISIT_SETTINGS = {"inpatient": 9201, "outpatient": 9202, "emergency": 9203}

# Type concepts, which record a row's provenance.
HEALTH_RECORD = 32817
ENCOUNTER_RECORD = 32827
PRESCRIPTION = 32838
DERIVED_PERIOD = 32882
RECORDED_OBSERVATION = 38000280
COST_RECORD = 50387063

GENERAL_PRACTICE = 38004446
UNITED_STATES = 4330442
MODEL_VERSION = 756265
