"""Payload inspection jobs over a folder of input tables; each takes
(spark, folder). The rule table is read once per job and compiled into
expressions; the payload flows are never collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.operators import inspect as I
from flowtide.operators.export import written_hourly
from flowtide.sources import tables as T

CREDENTIAL_ELEMENTS = ["ftp_user", "ftp_pass", "imap_login", "authorization"]


def _flows(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.PAYLOAD_FLOWS)


def _rules(spark: SparkSession, folder: str) -> list[I.Rule]:
    return I.load_rules(T.read_table(spark, folder, T.LABEL_RULES))


def classified_flows(spark: SparkSession, folder: str) -> tuple[DataFrame, list[I.Rule]]:
    rules = _rules(spark, folder)
    return I.classify(_flows(spark, folder), rules), rules


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    classified, _ = classified_flows(spark, folder)
    return classified.select("flow_id", "label", "direction")


def extracted_items(spark: SparkSession, folder: str) -> DataFrame:
    classified, rules = classified_flows(spark, folder)
    return I.extract(classified, rules)


ITEM_COLUMNS = ["flow_id", "label", "element", "seq", "extractor", "direction", "value"]


def extract_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    return extracted_items(spark, folder).select(*ITEM_COLUMNS)


def limited_items(spark: SparkSession, folder: str) -> DataFrame:
    return I.limit_fields(extracted_items(spark, folder))


def limit_extracted_fields(spark: SparkSession, folder: str) -> DataFrame:
    return limited_items(spark, folder).select(*ITEM_COLUMNS, "truncated")


def export_dpi_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the limited fields as JSON lines into hourly files; returns the lines."""
    return written_hourly(I.dpi_json_lines(limited_items(spark, folder)), "dpi")


def ssh_banners(spark: SparkSession, folder: str) -> DataFrame:
    return I.ssh_banners(_flows(spark, folder))


def text_protocol_commands(spark: SparkSession, folder: str) -> DataFrame:
    classified, _ = classified_flows(spark, folder)
    return I.text_commands(classified)


def extract_smtp_messages(spark: SparkSession, folder: str) -> DataFrame:
    classified, _ = classified_flows(spark, folder)
    return I.smtp_messages(classified)


def smtp_message_details(spark: SparkSession, folder: str) -> DataFrame:
    classified, _ = classified_flows(spark, folder)
    return I.smtp_message_details(classified)


def tftp_requests(spark: SparkSession, folder: str) -> DataFrame:
    return I.tftp_requests(_flows(spark, folder))


def services_on_unexpected_ports(spark: SparkSession, folder: str) -> DataFrame:
    classified, rules = classified_flows(spark, folder)
    return I.unexpected_port_services(classified, rules)


def cleartext_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and credential element: flows exposing it, distinct values
    and the first and last flow start."""
    items = extracted_items(spark, folder).where(F.col("element").isin(CREDENTIAL_ELEMENTS))
    return items.groupBy("sid", "element").agg(
        F.count_distinct("flow_id").alias("flows"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def http_host_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested HTTP host: flows naming it and distinct user agents."""
    items = extracted_items(spark, folder).where(F.col("label") == 80)
    hosts = (
        items.where(F.col("element") == "host")
        .select("flow_id", F.lower(F.regexp_replace("value", r"^[ \t]+|[ \t]+$", "")).alias("host"))
        .where(F.col("host") != "")
        .distinct()
    )
    agents = items.where(F.col("element") == "user_agent").select(
        "flow_id", F.col("value").alias("ua")
    ).distinct()
    return (
        hosts.join(agents, "flow_id", "left")
        .groupBy("host")
        .agg(F.count_distinct("flow_id").alias("flows"), F.count_distinct("ua").alias("user_agents"))
    )


def mail_news_responses(spark: SparkSession, folder: str) -> DataFrame:
    classified, _ = classified_flows(spark, folder)
    return I.server_responses(classified)
