"""Entity resolution for company pages across all directories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.html import first, record, tag
from gleanery.functions.text import shown_text
from gleanery.functions.urls import bare_domain
from gleanery.operators.components import connected_components
from gleanery.operators.joins import salted_join
from gleanery.plans.companies.directory import COMPANY_DOMAIN_SELECTOR
from gleanery.plans.web.store import parse_latest_pages
from gleanery.sources.scratch import materialize


def extract_company_keys(web_pages: DataFrame) -> DataFrame:
    """Extract the match keys ``name_key`` and ``domain_key`` from each company page; null if missing or empty."""
    extractor = record(name=first(tag("h1")), domain=first(COMPANY_DOMAIN_SELECTOR))
    pages = parse_latest_pages(web_pages, extractor, "page_kind = 'company'")
    return pages.select(
        "url",
        F.nullif(F.lower(shown_text("content.name")), F.lit("")).alias("name_key"),
        F.nullif(bare_domain(shown_text("content.domain")), F.lit("")).alias(
            "domain_key"
        ),
    )


def resolve_company_entities(company_keys: DataFrame) -> DataFrame:
    """Group pages connected by shared names or domains, adding each group's minimum URL and size.

    The match keys are the graph's nodes, and each page is an edge from its name to its domain. This avoids
    generating pairs of pages that share a key, regardless of how many there are.
    """
    node_cols = {
        "name_node": F.expr("'name:' || name_key"),
        "domain_node": F.expr("'domain:' || domain_key"),
    }
    pages = materialize(company_keys, "company-keys").withColumns(node_cols)
    pages = pages.withColumn(
        "node", F.expr("coalesce(name_node, domain_node, 'url:' || url)")
    )
    components = connected_components(
        pages.selectExpr("node AS a", "coalesce(domain_node, node) AS b")
    )
    node_stats = pages.groupBy("node").agg(
        F.expr("min(url) AS least_url"), F.expr("count(*) AS n_pages")
    )
    groups = (
        node_stats.join(components, "node")
        .groupBy("component")
        .agg(
            F.expr("min(least_url) AS group_url"), F.expr("sum(n_pages) AS group_size")
        )
    )
    node_groups = salted_join(components, groups, ["component"], spread_by=["node"])
    grouped_pages = salted_join(pages, node_groups, ["node"], spread_by=["url"])
    return grouped_pages.select(*company_keys.columns, "group_url", "group_size")
