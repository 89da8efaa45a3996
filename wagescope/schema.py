"""Job posting column names and the column groups used by the analyses."""

ROW_ORDER = "row_ord"
SOURCE = "source_file"
JOB_ID = "job_id"
SALARY = "salary_usd"
LOCAL_SALARY = "salary_local"
EXPERIENCE = "experience_level"
EDUCATION = "education_required"
LOCATION = "company_location"
SKILLS = "required_skills"

# Source columns, in the order they appear in cleaned tables.
POSTING_COLUMNS = (
    "job_id",
    "job_title",
    "salary_usd",
    "salary_currency",
    "salary_local",
    "experience_level",
    "employment_type",
    "company_location",
    "company_size",
    "employee_residence",
    "remote_ratio",
    "required_skills",
    "education_required",
    "years_experience",
    "industry",
    "posting_date",
    "application_deadline",
    "job_description_length",
    "benefits_score",
    "company_name",
)

# Numeric, date and text source columns. The job ID is excluded because it is passed through unchanged.
RAW_NUMERIC_COLUMNS = (
    "salary_usd",
    "salary_local",
    "years_experience",
    "remote_ratio",
    "job_description_length",
    "benefits_score",
)
DATE_COLUMNS = ("posting_date", "application_deadline")
TEXT_COLUMNS = tuple(
    name
    for name in POSTING_COLUMNS
    if name not in (JOB_ID, *RAW_NUMERIC_COLUMNS, *DATE_COLUMNS)
)

# Columns derived from the source columns during cleaning.
DERIVED_COLUMNS = (
    "days_to_deadline",
    "skills_count",
    "home_country_match",
    "experience_level_ord",
    "education_required_ord",
)

# Columns whose outliers are capped during cleaning.
CAPPED_COLUMNS = (
    "salary_usd",
    "salary_local",
    "years_experience",
    "job_description_length",
    "benefits_score",
)

# Input features of the salary models, in feature vector order.
NUMERIC_FEATURES = (
    "years_experience",
    "remote_ratio",
    "job_description_length",
    "benefits_score",
    "skills_count",
    "days_to_deadline",
    "home_country_match",
    "experience_level_ord",
    "education_required_ord",
)
CATEGORICAL_FEATURES = (
    "experience_level",
    "employment_type",
    "company_size",
    "industry",
    "company_location",
    "salary_currency",
)
NUMERIC_COLUMNS = (SALARY, LOCAL_SALARY, *NUMERIC_FEATURES)

# Features used to cluster postings into segments.
SEGMENT_FEATURES = (
    "salary_usd",
    "years_experience",
    "remote_ratio",
    "benefits_score",
    "skills_count",
    "job_description_length",
)

# Ordinal categories in ascending order. A level's rank is its 1-based position.
EXPERIENCE_LEVELS = ("EN", "MI", "SE", "EX")
EDUCATION_LEVELS = ("High School", "Associate", "Bachelor", "Master", "PhD")
COMPANY_SIZES = ("S", "M", "L")
