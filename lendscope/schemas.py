"""Schemas for the loan tables, the lookup tables and their source files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return build_schema(**dict.fromkeys(schema.names, TEXT))


_LOAN_DETAILS = {
    "city": TEXT,
    "state": TEXT,
    "zip": TEXT,
    "naics_code": TEXT,
    "business_type": TEXT,
    "race_ethnicity": TEXT,
    "gender": TEXT,
    "veteran": TEXT,
    "non_profit": TEXT,
    "jobs_retained": IntegerType(),
    "date_approved": TEXT,
    "lender": TEXT,
    "cd": TEXT,
}

HIERARCHY_COLUMNS = (
    "sector_code",
    "sector",
    "group_code",
    "industry_group",
    "industry",
)

LOANS = build_schema(loan_amount=MONEY, **_LOAN_DETAILS)
CLEAN_LOANS = build_schema(
    loan_amount=MONEY, **_LOAN_DETAILS, **dict.fromkeys(HIERARCHY_COLUMNS, TEXT)
)
LARGE_LOANS = build_schema(
    loan_range=TEXT, business_name=TEXT, address=TEXT, **_LOAN_DETAILS
)
LOAN_REISSUES = build_schema(released_on=DateType(), loan_amount=MONEY, **_LOAN_DETAILS)
FILE_LINES = build_schema(file_name=TEXT, line_no=LongType(), line=TEXT)

# The header row of a state file, and the first header field of each type of loan file.
LOAN_HEADER = (
    "LoanAmount,City,State,Zip,NAICSCode,BusinessType,RaceEthnicity,Gender,Veteran,NonProfit,"
    "JobsRetained,DateApproved,Lender,CD"
)
FIRST_HEADERS = {"loans": "LoanAmount", "large_loans": "LoanRange"}

LOOKUPS = {
    "sector_codes": build_schema(sector_code=TEXT, sector=TEXT),
    "group_codes": build_schema(group_code=TEXT, industry_group=TEXT),
    "industry_codes": build_schema(naics_code=TEXT, industry=TEXT),
    "state_counts": build_schema(state=TEXT, business_count=LongType()),
    "sector_counts": build_schema(sector=TEXT, business_count=LongType()),
    "group_counts": build_schema(industry_group=TEXT, business_count=LongType()),
    "industry_counts": build_schema(industry=TEXT, business_count=LongType()),
}

TABLES = {
    "loans": LOANS,
    "large_loans": LARGE_LOANS,
    "loan_reissues": LOAN_REISSUES,
    "loan_lines": FILE_LINES,
    "lookup_lines": FILE_LINES,
    **LOOKUPS,
}

# Maps each comparison column to its business count lookup table.
COUNT_TABLES = {
    "state": "state_counts",
    "sector": "sector_counts",
    "industry_group": "group_counts",
    "industry": "industry_counts",
}

# Lower and upper bounds in dollars of each large-loan band, keyed by the band's sort letter.
BAND_EDGES = {
    "a": (5_000_000, 10_000_000),
    "b": (2_000_000, 5_000_000),
    "c": (1_000_000, 2_000_000),
    "d": (350_000, 1_000_000),
    "e": (150_000, 350_000),
}

# Optional owner demographic columns, and the placeholder value for a missing response.
DEMOGRAPHICS = ("race_ethnicity", "gender", "veteran")
UNANSWERED = "Unanswered"


def check_schema(df: DataFrame, expected_schema: StructType, table_name: str) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has every expected column with the expected type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}, "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")
