"""Registry of all jobs and reports, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bookmill.plans.accounts.history import (
    contract_account_history,
    debtor_running_totals,
)
from bookmill.plans.accounts.networks import account_networks, onward_payment_trace
from bookmill.plans.accounts.totals import client_control_totals, top_creditors
from bookmill.plans.duplicates.families import resubmission_families
from bookmill.plans.duplicates.incoming import (
    accepted_book_duplicates,
    incoming_already_stored,
    resent_files,
)
from bookmill.plans.duplicates.payments import (
    cross_book_duplicates,
    in_file_duplicates,
    reused_payment_references,
)
from bookmill.plans.duplicates.similar import similar_books
from bookmill.plans.estimates.screening import approx_stored_hash_screen
from bookmill.plans.estimates.sketches import (
    approx_amount_quantiles,
    approx_distinct_payments,
    approx_heavy_accounts,
)
from bookmill.plans.exchange import catalogue, faults, invariance, profiles
from bookmill.plans.exchange.catalogue import (
    arrival_file_reconciliation,
    book_record_scan,
    detail_parse,
    header_parse,
)
from bookmill.plans.exchange.faults import (
    byte_transparency_audit,
    faulty_record_quarantine,
)
from bookmill.plans.exchange.invariance import (
    header_padding_invariance,
    partition_invariance,
    route_identity_check,
)
from bookmill.plans.exchange.manifests import manifest_load, manifest_reconciliation
from bookmill.plans.exchange.profiles import (
    book_length_profile,
    layout_adoption,
    registry_field_profile,
)
from bookmill.plans.ingest.loads import (
    ingest_books,
    ingest_concurrent_launches,
    ingest_entry_table,
    ingest_header_table,
    ingest_legacy_enabled,
    ingest_outcomes,
)
from bookmill.plans.ingest.recovery import (
    crashed_run_recovery,
    reprocess_stored_arrivals,
    resume_interrupted_runs,
)
from bookmill.plans.ingest.staged import (
    staged_change_log,
    staged_constraint_report,
    staged_entry_upsert,
)
from bookmill.plans.ingest.verdicts import (
    book_verdicts,
    client_verdict_summary,
    refused_launches,
    rejection_notices,
)
from bookmill.plans.models.amounts import unusual_amount_model
from bookmill.plans.models.failures import payment_failure_model
from bookmill.plans.models.volumes import daily_volume_forecast
from bookmill.plans.stored.columns import stored_column_profile
from bookmill.plans.stored.completeness import (
    entry_count_reconciliation,
    mandate_coverage,
    sequence_gaps,
)
from bookmill.plans.stored.diff import book_diff
from bookmill.plans.stored.exports import (
    book_export,
    export_reload_check,
    ordered_entry_export,
    publish_by_business_date,
)
from bookmill.plans.stored.ledger import (
    accepted_entry_handoff,
    outcome_ledger_audit,
    run_recovery_history,
)
from bookmill.plans.stored.maintenance import (
    amount_reconciliation,
    amount_rescale,
    content_hash_backfill,
)
from bookmill.sources.books import Books
from bookmill.streaming.bursts import stream_launch_bursts
from bookmill.streaming.cycle import exchange_cycle
from bookmill.streaming.entries import stream_duplicate_alerts, stream_entry_upsert
from bookmill.streaming.exchange import stream_exchange_totals, stream_unlaunched_files
from bookmill.streaming.ingest import stream_ingest_books, stream_ingest_restart

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        ingest_books,
        book_verdicts,
        ingest_header_table,
        ingest_entry_table,
        ingest_outcomes,
        ingest_legacy_enabled,
        resume_interrupted_runs,
        reprocess_stored_arrivals,
        stream_ingest_books,
        stream_ingest_restart,
        ingest_concurrent_launches,
        crashed_run_recovery,
        exchange_cycle,
        book_record_scan,
        header_parse,
        detail_parse,
        book_length_profile,
        faulty_record_quarantine,
        registry_field_profile,
        byte_transparency_audit,
        arrival_file_reconciliation,
        manifest_load,
        manifest_reconciliation,
        staged_entry_upsert,
        staged_constraint_report,
        staged_change_log,
        content_hash_backfill,
        amount_rescale,
        book_export,
        export_reload_check,
        ordered_entry_export,
        publish_by_business_date,
        rejection_notices,
        refused_launches,
        accepted_entry_handoff,
        entry_count_reconciliation,
        sequence_gaps,
        amount_reconciliation,
        mandate_coverage,
        book_diff,
        route_identity_check,
        partition_invariance,
        header_padding_invariance,
        outcome_ledger_audit,
        stored_column_profile,
        in_file_duplicates,
        accepted_book_duplicates,
        reused_payment_references,
        cross_book_duplicates,
        incoming_already_stored,
        resent_files,
        similar_books,
        resubmission_families,
        account_networks,
        onward_payment_trace,
        client_control_totals,
        client_verdict_summary,
        layout_adoption,
        run_recovery_history,
        debtor_running_totals,
        top_creditors,
        contract_account_history,
        stream_entry_upsert,
        stream_duplicate_alerts,
        stream_exchange_totals,
        stream_launch_bursts,
        stream_unlaunched_files,
        approx_distinct_payments,
        approx_amount_quantiles,
        approx_heavy_accounts,
        approx_stored_hash_screen,
        payment_failure_model,
        unusual_amount_model,
        daily_volume_forecast,
    )
}

# Reports that depend only on books, so they can also run on a folder of book files.
BOOK_REPORTS: dict[str, Callable[[Books], DataFrame]] = {
    "book_record_scan": catalogue.scan_records,
    "header_parse": catalogue.book_headers,
    "detail_parse": catalogue.book_details,
    "book_length_profile": profiles.length_profile,
    "faulty_record_quarantine": faults.quarantine_faults,
    "byte_transparency_audit": faults.unprintable_fields,
    "partition_invariance": invariance.compare_readings,
    "header_padding_invariance": invariance.load_variants,
}
