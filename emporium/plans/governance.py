"""Governance jobs: masked and column-restricted customer tables per role."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.config import new_run_dir
from emporium.functions.masking import mask_email
from emporium.operators.clean import handle_nulls
from emporium.operators.governance import (
    EMAIL_POLICIES,
    EMAIL_ROLES,
    PHONE_POLICIES,
    REGION_GRANTS,
    ROLE_GRANTS,
    apply_masks,
    project_by_tags,
    visible_rows,
)
from emporium.operators.customers import versions
from emporium.plans.curation import curated_frames
from emporium.schemas import SHOP_CUSTOMERS, SHOP_ORDERS
from emporium.sources.tables import read_entities, read_table


def mask_customer_emails(spark: SparkSession, data_dir: str, is_admin: bool = False) -> DataFrame:
    """Customer emails, partially masked for everyone outside the admin group."""
    customers = handle_nulls(read_table(spark, data_dir, SHOP_CUSTOMERS))
    return customers.select("customer_id", mask_email("email", is_admin).alias("email_masked"))


def customer_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per curated customer with the personal columns of the PII table."""
    customers = curated_frames(read_entities(spark, data_dir), entities=("customers",))["customers"]
    return customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "email",
        F.col("phone").alias("phone_number"),
        F.lit(None).cast("date").alias("date_of_birth"),
    )


def mask_pii_constant(spark: SparkSession, data_dir: str, role: str = "restricted_analyst") -> DataFrame:
    """The PII table as a restricted analyst sees it: every email replaced by a constant."""
    pii = customer_pii(spark, data_dir)
    shown = apply_masks(pii, EMAIL_POLICIES, role, EMAIL_ROLES)
    return shown.select("customer_id", "customer_name", "email").orderBy("customer_id")


def apply_role_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one masked email table per role and return all of them with the role name."""
    pairs = (
        handle_nulls(read_table(spark, data_dir, SHOP_CUSTOMERS))
        .select("customer_id", "email")
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    run = new_run_dir(spark, "role-masks")
    out = None
    for role in EMAIL_ROLES:
        path = f"{run}/customer_emails_{role}"
        apply_masks(pairs, EMAIL_POLICIES, role, EMAIL_ROLES).write.mode("overwrite").parquet(path)
        shown = spark.read.parquet(path).select(
            F.lit(role).alias("role"), "customer_id", F.col("email").alias("email_shown")
        )
        out = shown if out is None else out.unionByName(shown)
    return out


def publish_regional_orders(
    spark: SparkSession, data_dir: str, grants: Sequence[tuple[str, str]] = REGION_GRANTS, roles: Sequence[str] = EMAIL_ROLES
) -> DataFrame:
    """Publish one table of orders per role, and return all of them with the role name.

    A role sees the orders of the regions granted to it, with the customer's current e-mail address and phone
    number masked for it.
    """
    customers = handle_nulls(read_table(spark, data_dir, SHOP_CUSTOMERS))
    history = versions(customers, "customer_id", ["name", "email", "phone", "city"], "dt")
    current = history.where("valid_to is null").select(F.col("customer_id").alias("_customer"), "email", "phone")
    orders = read_table(spark, data_dir, SHOP_ORDERS).select("order_id", "customer_id", "store_region")
    run = new_run_dir(spark, "regional-orders")
    published = []
    for role in roles:
        seen = visible_rows(orders, "store_region", role, grants)
        known = seen.join(current, F.col("customer_id") == F.col("_customer"), "left").drop("_customer")
        table = apply_masks(known, EMAIL_POLICIES + PHONE_POLICIES, role, EMAIL_ROLES).withColumnsRenamed({"email": "email_shown", "phone": "phone_shown"})
        path = f"{run}/orders_{role}"
        table.write.mode("overwrite").parquet(path)
        published.append(spark.read.schema(table.schema).parquet(path).select(F.lit(role).alias("role"), "*"))
    return reduce(DataFrame.unionByName, published)


def project_columns_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer rows per role with only the columns its grants allow.

    Returns ``(role, column_name)`` for the columns of each published table.
    """
    customers = read_table(spark, data_dir, SHOP_CUSTOMERS)
    run = new_run_dir(spark, "tag-projection")
    rows = []
    for role in ROLE_GRANTS:
        path = f"{run}/customers_{role}"
        project_by_tags(customers, role).write.mode("overwrite").parquet(path)
        rows.extend((role, c) for c in spark.read.parquet(path).columns)
    return spark.createDataFrame(rows, "role string, column_name string")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the raw tables)
# ---------------------------------------------------------------------------

REGIONAL_ORDERS_SQL = """
WITH granted AS (FROM (VALUES ('admins', 'north'), ('admins', 'south'), ('admins', 'east'), ('admins', 'west'),
                              ('data_analyst', 'north'), ('data_analyst', 'south'), ('restricted_analyst', 'west')) v(role, region)),
copies AS (SELECT nullif(customer_id, '') AS customer_id, nullif(email, '') AS email, nullif(phone, '') AS phone,
                  row_number() OVER (PARTITION BY customer_id ORDER BY dt DESC, nullif(name, '') NULLS FIRST, nullif(email, '') NULLS FIRST,
                                     nullif(phone, '') NULLS FIRST, nullif(city, '') NULLS FIRST) AS n
           FROM shop_customers WHERE nullif(customer_id, '') IS NOT NULL)
SELECT role, order_id, o.customer_id, store_region,
       CASE role WHEN 'admins' THEN email WHEN 'restricted_analyst' THEN '***MASKED***'
            ELSE CASE WHEN contains(email, '@') THEN left(email, 2) || '*****' || substr(email, instr(email, '@')) WHEN email IS NOT NULL THEN '*****' END
       END AS email_shown,
       CASE role WHEN 'admins' THEN phone ELSE '***MASKED***' END AS phone_shown
FROM shop_orders o JOIN granted ON lower(trim(store_region)) = region
LEFT JOIN (FROM copies WHERE n = 1) c ON o.customer_id = c.customer_id
"""
