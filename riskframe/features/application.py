"""Features derived from the loan application form."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, try_divide

from riskframe.functions.arithmetic import floor_divide
from riskframe.functions.rowwise import row_count_equal, row_mean, row_median, row_sum
from riskframe.operators.cleaning import nullify_day_placeholders
from riskframe.operators.columns import pack_columns, get_string_columns
from riskframe.preprocessing.drop import (
    NULL_COUNT_LIMIT,
    NullLimit,
    SparseColumnDropper,
    restore_dropped_columns,
)
from riskframe.preprocessing.encode import (
    CategoryEncoder,
    OneHotEncoder,
    OneHotFlags,
    build_one_hot_entries,
)
from riskframe.preprocessing.impute import RoleImputer
from riskframe.sources.schemas import APPLICANT_ID, LABEL, get_declared_columns
from riskframe.sources.tables import (
    TableCatalog,
    Tables,
    union_applications,
    read_table,
)

CATEGORICAL_COLUMNS = get_declared_columns("application_test", "string")
CONTINUOUS_COLUMNS = get_declared_columns("application_test", "double")
FLAG_COLUMNS = get_declared_columns("application_test", "int")
NUMERIC_COLUMNS = CONTINUOUS_COLUMNS + FLAG_COLUMNS
APPLICATION_COLUMNS = CATEGORICAL_COLUMNS + NUMERIC_COLUMNS

EXT_SOURCE_COLUMNS = [
    name for name in CONTINUOUS_COLUMNS if name.startswith("ext_source_")
]
ENQUIRY_COLUMNS = [
    name for name in CONTINUOUS_COLUMNS if name.startswith("amt_req_credit_bureau_")
]
SOCIAL_CIRCLE_COLUMNS = [
    name for name in CONTINUOUS_COLUMNS if name.endswith("_social_circle")
]
DOCUMENT_FLAGS = [name for name in FLAG_COLUMNS if name.startswith("flag_document_")]
CONTACT_FLAGS = [name for name in FLAG_COLUMNS if name not in DOCUMENT_FLAGS]


def nullify_days_employed_placeholder(applications: DataFrame) -> DataFrame:
    """Replace the ``days_employed`` placeholder for unemployed applicants with null."""
    return nullify_day_placeholders(applications, ["days_employed"])


def load_training_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training applications and apply `nullify_days_employed_placeholder`."""
    return nullify_days_employed_placeholder(
        read_table(spark, data_dir, "application_train")
    )


def load_all_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training and test applications and apply `nullify_days_employed_placeholder`."""
    return nullify_days_employed_placeholder(
        union_applications(TableCatalog(spark, data_dir))
    )


def with_application_features(applications: DataFrame) -> DataFrame:
    """Add 19 features covering affordability, contactability, enquiries and external scores."""
    income = col("amt_income_total")
    annuity = col("amt_annuity")
    return nullify_days_employed_placeholder(applications).withColumns(
        {
            "hdwmqy": row_sum(ENQUIRY_COLUMNS),
            "mean_eq": row_mean(ENQUIRY_COLUMNS),
            "days_work": try_divide("days_employed", "days_birth"),
            "days_unemp": F.abs("days_birth") - F.abs("days_employed"),
            "inc_per_price": try_divide(income, "amt_goods_price"),
            "cred_per_price": try_divide("amt_credit", "amt_goods_price"),
            "ann_per_price": try_divide(annuity, "amt_goods_price"),
            "inc_per": try_divide(income, col("cnt_fam_members") + 1),
            "inc_per_cred": try_divide(income, "amt_credit"),
            "emp_per_cred": try_divide("days_employed", "amt_credit"),
            "pay_rate": try_divide(annuity, "amt_credit"),
            "loan_pay": income - annuity,
            "soc_cir": floor_divide(
                row_sum(SOCIAL_CIRCLE_COLUMNS), len(SOCIAL_CIRCLE_COLUMNS)
            ),
            "contact": row_sum(CONTACT_FLAGS),
            "ext_mean": row_mean(EXT_SOURCE_COLUMNS),
            "ext_med": row_median(EXT_SOURCE_COLUMNS),
            "ext_min": least(*EXT_SOURCE_COLUMNS),
            "ext_max": greatest(*EXT_SOURCE_COLUMNS),
            "document_count": row_count_equal(DOCUMENT_FLAGS, 1),
        }
    )


def format_application_output(features: DataFrame) -> DataFrame:
    """Drop string columns and pack the document flags into a single array column for output."""
    return pack_columns(
        features.drop(*get_string_columns(features)), {"document_flags": DOCUMENT_FLAGS}
    )


def fit_form_categories(tables: Tables) -> OneHotFlags:
    """Fit a one-hot encoder on training and test rows together so both share one vocabulary."""
    applications = union_applications(tables)
    return OneHotEncoder(get_string_columns(applications), "categories").fit(
        applications
    )


def fit_form_cleaning(
    tables: Tables, null_limit: NullLimit = NULL_COUNT_LIMIT
) -> PipelineModel:
    """Fit a pipeline that drops sparse columns, imputes the rest and encodes categoricals."""
    train_df = tables["application_train"].drop(APPLICANT_ID, LABEL)
    dropper = SparseColumnDropper(train_df.columns, null_limit).fit(train_df)
    imputer = RoleImputer(
        [name for name in train_df.columns if name not in dropper.dropped]
    ).fit(train_df)
    encoder = CategoryEncoder(
        [name for name in get_string_columns(train_df) if name in imputer.kept]
    ).fit(train_df)
    return PipelineModel([dropper, imputer, encoder])


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns and 19 derived features for all training and test applications."""
    return format_application_output(
        with_application_features(union_applications(TableCatalog(spark, data_dir)))
    )


def application_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero one-hot entries of all applications, indexed by column name and value."""
    applications = union_applications(TableCatalog(spark, data_dir))
    encoder = CategoryEncoder(sorted(CATEGORICAL_COLUMNS)).fit(applications)
    return build_one_hot_entries(applications, APPLICANT_ID, encoder)


def application_cleaning(
    spark: SparkSession, data_dir: str, null_limit: NullLimit = NULL_COUNT_LIMIT
) -> DataFrame:
    """Impute and encode all applications with a pipeline fitted on the training set.

    Dropped columns are restored as all-null columns.
    """
    tables = TableCatalog(spark, data_dir)
    cleaning_model = fit_form_cleaning(tables, null_limit)
    column_types = {APPLICANT_ID: "bigint", LABEL: "int"}
    column_types |= {
        name: "int" if name in CATEGORICAL_COLUMNS else "double"
        for name in APPLICATION_COLUMNS
    }
    return restore_dropped_columns(
        cleaning_model.transform(union_applications(tables)), column_types
    )
