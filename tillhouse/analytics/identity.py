"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from tillhouse.functions.text import clean_email, clean_phone
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.rules import EMAIL_LIKE_PATTERN

# An email or phone number shared by more accounts than this is treated as a placeholder and excluded from matching.
MAX_ACCOUNTS_PER_IDENTIFIER = 20


def identity_clusters(
    customer_versions: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_IDENTIFIER
) -> DataFrame:
    """Return each account with its cluster ID (the cluster's lowest customer ID) and cluster size.

    Two accounts are linked if any of their versions share an email address or phone number, and clusters are the
    connected components of that graph. Each account gets an edge only to the lowest ID that shares the identifier.
    """
    accounts = customer_versions.filter("customer_id IS NOT NULL")
    email = when(col("email").like(EMAIL_LIKE_PATTERN), clean_email("email"))
    phone = when(col("phone").rlike("[1-9]"), clean_phone("phone"))
    contacts = (
        accounts.select("customer_id", explode(array(email, phone)).alias("contact"))
        .dropna()
        .distinct()
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_accounts))
    )
    members = connected_components(
        lookup(contacts, shared_contacts, "contact", "inner"),
        "customer_id",
        "first_holder",
    )
    members = members.selectExpr("node AS customer_id", "root AS cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = (
        accounts.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    return lookup(clustered, cluster_sizes, "cluster_id").fillna({"cluster_size": 1})
