"""Runnable write jobs of ``(spark, location)``.

Each job computes its report and new tables from the snapshot at
``location``, writes them to a fresh folder under the session's shared
folder (``spark.checkpoint.dir``), and returns the report read back from
what was written.  Reading back cuts the lineage, so a lost executor never
recomputes the job, and the report always equals the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolcrew.operators import (
    accounts,
    catalog_edits,
    crews,
    dispatch,
    intake,
    loading,
    merging,
    quality,
    references,
    retention,
    scheduling,
    screens,
    stock,
    stock_log,
    stock_moves,
)
from coolcrew.session import new_output_path
from coolcrew.sources import snapshot
from coolcrew.sources.tables import TABLE_SCHEMAS, load_tables, table_schema, write_table

AS_OF = "2026-01-01 00:00:00"


def persist(spark: SparkSession, job: str, outputs: dict[str, DataFrame], output: str | None = None) -> DataFrame:
    """Write every output table of a job; return its report read back."""
    output = output or new_output_path(spark, job)
    for name, df in outputs.items():
        if name in TABLE_SCHEMAS:
            df = df.select(*table_schema(name).fieldNames())
        write_table(df, output, name)
    return spark.read.parquet(f"{output}/report.parquet")


def schedule_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.schedule_conflicts(load_tables(spark, location))


def customer_double_bookings(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.customer_double_bookings(load_tables(spark, location))


def crew_diff(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.crew_diff(load_tables(spark, location))


def rollup_booking_status(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Roll up every booking's status from its crew and write both booking tables."""
    t = load_tables(spark, location)
    report = scheduling.rollup_booking_status(t)
    rolled = report.select("channel", "booking_id", "rolled_status")
    service, product = scheduling.apply_rolled_status(t, rolled)
    return persist(spark, "rollup_booking_status",
                   {"report": report, "service_booking": service, "product_booking": product}, output)


def check_capacity(spark: SparkSession, location: str) -> DataFrame:
    return stock.check_capacity(load_tables(spark, location))


def allocate_fifo(spark: SparkSession, location: str) -> DataFrame:
    return stock.allocate_fifo(load_tables(spark, location))


def retire_warehouses(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    report = stock.retire_warehouses(t)
    return persist(spark, "retire_warehouses",
                   {"report": report, "warehouse": stock.retired_warehouse_table(t, report, as_of)}, output)


def record_logins(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    report, table = accounts.record_logins(load_tables(spark, location))
    return persist(spark, "record_logins", {"report": report, "user_account": table}, output)


def register_users(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    out = accounts.register_users(t)
    return persist(spark, "register_users", {
        "report": out["report"],
        "rejects": out["report"].filter("NOT accepted"),
        "user_account": t.user_account.unionByName(out["user_account"]),
        "technician": t.technician.unionByName(out["technician"]),
        "customer": out["customer"],
    }, output)


def purge_accounts(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    return persist(spark, "purge_accounts", accounts.purge_accounts(load_tables(spark, location), as_of), output)


def deactivate_dormant_users(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    return persist(spark, "deactivate_dormant_users",
                   accounts.deactivate_dormant_users(load_tables(spark, location), as_of), output)


def expire_tokens(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    return persist(spark, "expire_tokens", accounts.expire_tokens(load_tables(spark, location), as_of), output)


def account_dates(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    return accounts.account_dates(load_tables(spark, location), as_of)


def validate_accounts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Split accounts into valid rows and rejects with their failed rules."""
    t = load_tables(spark, location)
    checked = accounts.validate_accounts(t)
    rows = t.user_account.join(checked, "ua_id")
    output = output or new_output_path(spark, "validate_accounts")
    write_table(checked, output, "report")
    report = spark.read.parquet(f"{output}/report.parquet")
    write_table(t.user_account.join(report.filter("valid").select("ua_id"), "ua_id", "left_semi"), output, "valid")
    write_table(rows.join(report.filter("NOT valid").select("ua_id"), "ua_id", "left_semi"), output, "rejects")
    return report


def audit_references(spark: SparkSession, location: str) -> DataFrame:
    return quality.audit_references(load_tables(spark, location))


def audit_constraints(spark: SparkSession, location: str) -> DataFrame:
    return quality.audit_constraints(load_tables(spark, location))


def sanitize_booking_text(spark: SparkSession, location: str) -> DataFrame:
    return quality.sanitize_booking_text(load_tables(spark, location))


def format_service_listing(spark: SparkSession, location: str) -> DataFrame:
    return quality.format_service_listing(load_tables(spark, location))


def intake_service_bookings(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    out = intake.intake_service_bookings(t, as_of)
    return persist(spark, "intake_service_bookings", {
        "report": out["report"], "rejects": out["rejects"],
        "service_booking": t.service_booking.unionByName(out["service_booking"]),
    }, output)


def intake_product_bookings(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    out = intake.intake_product_bookings(t)
    return persist(spark, "intake_product_bookings", {
        "report": out["report"], "rejects": out["rejects"],
        "product_booking": t.product_booking.unionByName(out["product_booking"]),
    }, output)


def cancel_bookings(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return persist(spark, "cancel_bookings", intake.cancel_bookings(load_tables(spark, location)), output)


def ingest_product_documents(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    t = load_tables(spark, location)
    out = intake.ingest_product_documents(t)
    variants = out["product_variant"].drop("request_id", "pos")
    return persist(spark, "ingest_product_documents", {
        "report": out["report"], "rejects": out["rejects"],
        "product": t.product.unionByName(out["product"]),
        "product_feature": t.product_feature.unionByName(out["product_feature"]),
        "product_spec": t.product_spec.unionByName(out["product_spec"]),
        "product_variant": t.product_variant.unionByName(variants),
    }, output)


def load_domain_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return snapshot.load_domain_tables(spark, location, output or new_output_path(spark, "snapshot"))


def parse_request_log(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    output = output or new_output_path(spark, "request_log")
    paths = snapshot.write_parsed_requests(load_tables(spark, location).api_request, output)
    return snapshot.read_parsed_requests(spark, *paths)


def admin_service_listing(spark: SparkSession, location: str, **screen) -> DataFrame:
    return screens.admin_service_listing(load_tables(spark, location), **screen)


def export_service_bookings_json(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write live service bookings as nested JSON Lines (nulls kept) and read them back."""
    rows = screens.service_bookings_export(load_tables(spark, location))
    path = f"{output or new_output_path(spark, 'service_bookings_json')}/service_bookings.jsonl"
    snapshot.export_json_lines(rows, path)
    return snapshot.read_json_lines(spark, path, rows.schema).select(
        *[F.col(c) for c in rows.columns]
    )


def receive_stock(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return persist(spark, "receive_stock", stock_moves.receive_stock(load_tables(spark, location)), output)


def transfer_stock(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return persist(spark, "transfer_stock", stock_moves.transfer_stock(load_tables(spark, location)), output)


def confirm_bookings(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    out = stock_moves.confirm_bookings(load_tables(spark, location))
    out.pop("drawn")
    return persist(spark, "confirm_bookings", out, output)


def change_booking_quantity(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    return persist(spark, "change_booking_quantity",
                   stock_moves.change_booking_quantity(load_tables(spark, location), as_of), output)


def delete_product_bookings(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    return persist(spark, "delete_product_bookings",
                   stock_moves.delete_product_bookings(load_tables(spark, location), as_of), output)


def assign_technicians(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return persist(spark, "assign_technicians", crews.assign_technicians(load_tables(spark, location)), output)


def advance_assignments(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return persist(spark, "advance_assignments", crews.advance_assignments(load_tables(spark, location)), output)


def replace_product_children(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return persist(spark, "replace_product_children",
                   catalog_edits.replace_product_children(load_tables(spark, location)), output)


def refresh_spec_sheets(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Apply product edits to features and specs and publish the sheets of the stored result."""
    output = output or new_output_path(spark, "refresh_spec_sheets")
    for name, table in catalog_edits.edit_spec_sheets(load_tables(spark, location)).items():
        write_table(table, output, name)
    return persist(spark, "refresh_spec_sheets", {"report": catalog_edits.spec_sheets(load_tables(spark, output))}, output)


def resolve_request_references(spark: SparkSession, location: str) -> DataFrame:
    return references.resolve_references(load_tables(spark, location))


def sync_crew(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return persist(spark, "sync_crew", crews.sync_crew(load_tables(spark, location)), output)


def export_users_csv(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write every account with a known role as CSV and return the rows read back."""
    path = f"{output or new_output_path(spark, 'users_csv')}/users.csv"
    snapshot.export_users_csv(load_tables(spark, location), path)
    return snapshot.read_users_csv(spark, path)


def merge_duplicate_customers(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    """Merge customer accounts that share an email; the tables follow from the stored report."""
    t = load_tables(spark, location)
    output = output or new_output_path(spark, "merge_duplicate_customers")
    report = persist(spark, "merge_duplicate_customers", {"report": merging.duplicate_customers(t)}, output)
    for name, table in merging.absorb_customers(t, report, as_of).items():
        write_table(table, output, name)
    return report


def apply_order_edits(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return persist(spark, "apply_order_edits", stock_log.apply_order_edits(load_tables(spark, location)), output)


def stock_movement_ledger(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the ledger and the closing inventory, and fail unless one explains the other."""
    t = load_tables(spark, location)
    output = output or new_output_path(spark, "stock_movement_ledger")
    report = persist(spark, "stock_movement_ledger", stock_log.stock_movement_ledger(t), output)
    closing = load_tables(spark, output).inventory
    wrong = stock_log.unbalanced_stock(t.inventory, report, closing).first()
    if wrong:
        raise RuntimeError(f"the ledger doesn't explain the closing stock of {wrong}")
    return report


def dispatch_open_bookings(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    return persist(spark, "dispatch_open_bookings", dispatch.dispatch_open_bookings(load_tables(spark, location), as_of), output)


def purge_deleted_rows(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    return persist(spark, "purge_deleted_rows", retention.purge_deleted_rows(load_tables(spark, location), as_of), output)


def nightly_housekeeping(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    """Run all clean-up jobs, write the next snapshot, and publish the rows that changed with old and new values."""
    before = load_tables(spark, location)
    after = retention.nightly_housekeeping(before, as_of)
    tables = {name: after.table(name) for name in retention.TABLES}
    report = persist(spark, "nightly_housekeeping", {"report": retention.changed_rows(before, after)} | tables, output)
    return report.select("table_name", "row_id", "change", "columns")


def merge_duplicate_products(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    """Merge products that the catalogue holds twice; the tables follow from the stored report."""
    t = load_tables(spark, location)
    output = output or new_output_path(spark, "merge_duplicate_products")
    report = persist(spark, "merge_duplicate_products", {"report": merging.duplicate_products(t)}, output)
    for name, table in merging.absorb_products(t, report, as_of).items():
        write_table(table, output, name)
    return report


def prepare_database_load(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return persist(spark, "prepare_database_load", loading.prepare_database_load(load_tables(spark, location)), output)
