"""Company directory jobs and reports that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans.companies import directory, identity
from gleanery.sources.scratch import new_scratch_path
from gleanery.sources.tables import WEB_PAGES


def company_directory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listed companies and their domains as CSV to a new scratch directory, and return them."""
    output_dir = new_scratch_path(spark, "company-export")
    return directory.export_directory(
        spark,
        WEB_PAGES.path_in(data_dir),
        f"{output_dir}/companies",
        f"{output_dir}/rejected",
    ).rows


def directory_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing's name and link counts match and whether its links resolve to domains."""
    return directory.audit_name_link_pairing(WEB_PAGES.load(spark, data_dir))


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company pages with the entity group that each belongs to."""
    return identity.resolve_company_entities(
        identity.extract_company_keys(WEB_PAGES.load(spark, data_dir))
    )
