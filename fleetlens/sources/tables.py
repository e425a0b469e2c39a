"""Declared schemas of the exported telemetry tables and the readers that use them.

Every telemetry table carries ``server_id``; snapshot tables add ``collected_at``.
Timestamps are zone-less (``timestamp_ntz``). Reading with a declared schema means a
file with a drifted or extra column fails loudly instead of silently changing types,
and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "fleet_servers": (
        "server_id bigint, collected_at timestamp_ntz, server_name string, product_version string, "
        "started_at timestamp_ntz, ms_ticks bigint, cpu_count bigint, max_workers bigint, "
        "physical_memory_mb bigint, agent_running boolean"
    ),
    "wait_counters": (
        "server_id bigint, collected_at timestamp_ntz, wait_type string, waiting_tasks bigint, "
        "wait_ms bigint, signal_wait_ms bigint, max_wait_ms bigint"
    ),
    "request_samples": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint, "
        "blocking_session_id bigint, status string, command string, database_name string, "
        "login_name string, host_name string, program_name string, started_at timestamp_ntz, "
        "elapsed_ms bigint, cpu_ms bigint, reads bigint, physical_reads bigint, writes bigint, "
        "wait_type string, wait_ms bigint, open_transactions bigint, percent_complete double, "
        "sql_handle string, plan_handle string, statement_start_offset bigint, "
        "statement_end_offset bigint"
    ),
    "plan_cache_stats": (
        "server_id bigint, collected_at timestamp_ntz, sql_handle string, plan_handle string, "
        "statement_start_offset bigint, statement_end_offset bigint, database_name string, "
        "executions bigint, total_cpu_us bigint, min_cpu_us bigint, last_cpu_us bigint, "
        "total_elapsed_us bigint, logical_reads bigint, min_logical_reads bigint, "
        "physical_reads bigint, logical_writes bigint, created_at timestamp_ntz, "
        "last_run_at timestamp_ntz, batch_text string"
    ),
    "errorlog_lines": (
        "server_id bigint, log_number bigint, log_date timestamp_ntz, process_info string, text string"
    ),
    "backup_sets": (
        "server_id bigint, backup_id bigint, backup_uuid string, base_uuid string, "
        "media_set_id bigint, database_name string, kind string, is_copy_only boolean, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, size_bytes bigint, "
        "first_lsn decimal(25,0), last_lsn decimal(25,0), checkpoint_lsn decimal(25,0), "
        "base_lsn decimal(25,0), devices array<string>, "
        "db_files array<struct<logical_name: string, file_type: string, size_bytes: bigint>>, "
        "user_name string"
    ),
    "agent_jobs": (
        "server_id bigint, job_id string, job_name string, is_enabled boolean, last_outcome int, "
        "category string, step_names array<string>"
    ),
    "agent_job_history": (
        "server_id bigint, instance_id bigint, job_id string, step_id int, step_name string, "
        "message string, run_status int, run_date int, run_time int, run_duration int, "
        "retries_attempted int"
    ),
    "db_file_sizes": (
        "server_id bigint, collected_at timestamp_ntz, database_id bigint, database_name string, "
        "state string, recovery_model string, file_id bigint, file_type int, logical_name string, "
        "physical_path string, mount_point string, size_pages bigint, used_pages bigint, "
        "initial_pages bigint, volume_total_bytes bigint, volume_available_bytes bigint"
    ),
    "replica_health": (
        "server_id bigint, collected_at timestamp_ntz, group_name string, replica_server string, "
        "role int, is_local boolean, database_name string, sync_state string, "
        "is_failover_ready boolean, is_suspended boolean, send_queue_kb bigint, "
        "send_rate_kbps bigint, redo_queue_kb bigint, redo_rate_kbps bigint, "
        "last_commit_at timestamp_ntz, has_health_detection boolean"
    ),
}

# Tables a site may export in addition to the ones above. The reports over them take
# DataFrames, so they run on any source that produces these columns.
OPTIONAL_SCHEMAS: dict[str, str] = {
    "file_io": (
        "server_id bigint, collected_at timestamp_ntz, database_id bigint, database_name string, "
        "file_id bigint, num_reads bigint, bytes_read bigint, io_stall_read_ms bigint, "
        "num_writes bigint, bytes_written bigint, io_stall_write_ms bigint, io_stall_ms bigint"
    ),
    "perf_counters": (
        "server_id bigint, collected_at timestamp_ntz, object_name string, counter_name string, "
        "instance_name string, cntr_value bigint"
    ),
    "schedulers": (
        "server_id bigint, collected_at timestamp_ntz, scheduler_id bigint, status string, "
        "current_workers bigint, active_workers bigint, runnable_tasks bigint, work_queue bigint"
    ),
    "index_stats": (
        "server_id bigint, collected_at timestamp_ntz, database_id bigint, database_name string, "
        "object_id bigint, index_id bigint, user_seeks bigint, user_scans bigint, "
        "user_lookups bigint, user_updates bigint, last_user_seek timestamp_ntz, "
        "last_user_scan timestamp_ntz, last_user_lookup timestamp_ntz, last_user_update timestamp_ntz"
    ),
    "catalog_objects": (
        "server_id bigint, database_id bigint, object_id bigint, schema_name string, "
        "object_name string, object_type string"
    ),
    "catalog_partitions": (
        "server_id bigint, database_id bigint, hobt_id bigint, allocation_unit_id bigint, "
        "object_id bigint, index_id bigint, index_name string"
    ),
    "partition_stats": (
        "server_id bigint, database_id bigint, object_id bigint, index_id bigint, partition_number bigint, "
        "row_count bigint, used_pages bigint, reserved_pages bigint"
    ),
    "missing_index_details": (
        "server_id bigint, collected_at timestamp_ntz, database_id bigint, index_handle bigint, "
        "group_handle bigint, statement string, equality_columns string, "
        "inequality_columns string, included_columns string"
    ),
    "table_stats": (
        "server_id bigint, collected_at timestamp_ntz, database_name string, schema_name string, "
        "object_name string, object_type string, stats_id bigint, stats_name string, "
        "last_updated timestamp_ntz, rows bigint, rows_sampled bigint, steps bigint"
    ),
    "table_sizes": (
        "server_id bigint, schema_name string, table_name string, data_length bigint, "
        "index_length bigint, data_free bigint"
    ),
    "db_users": (
        "server_id bigint, database_name string, uid bigint, name string, sid string, "
        "is_login boolean, is_aliased boolean, has_db_access boolean, is_nt_user boolean, "
        "is_nt_group boolean, is_sql_user boolean, is_sql_role boolean"
    ),
    "role_members": "server_id bigint, database_name string, member_uid bigint, group_uid bigint",
    "logins": (
        "server_id bigint, sid string, login_name string, default_database string, "
        "is_sysadmin boolean"
    ),
    "owned_assets": "server_id bigint, asset_kind string, asset_name string, owner_sid string",
    "server_permissions": (
        "server_id bigint, class_desc string, permission_name string, state_desc string, "
        "grantee_name string, grantor_name string"
    ),
    "locks": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint, "
        "database_id bigint, database_name string, resource_type string, "
        "resource_description string, associated_entity_id bigint, request_mode string, "
        "request_status string, request_count bigint"
    ),
    "waiting_tasks": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, exec_context_id bigint, "
        "wait_type string, wait_duration_ms bigint, blocking_session_id bigint, "
        "resource_description string"
    ),
    "tasks": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint, "
        "exec_context_id bigint, task_state string, context_switches bigint, pending_io_count bigint, "
        "pending_io_bytes bigint, wait_type string, wait_duration_ms bigint"
    ),
    "transactions": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint, "
        "transaction_id bigint, transaction_name string, database_id bigint, "
        "database_name string, begin_time timestamp_ntz, log_record_count bigint, "
        "log_bytes_used bigint"
    ),
    "task_space_usage": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint, "
        "exec_context_id bigint, user_alloc_pages bigint, user_dealloc_pages bigint, "
        "internal_alloc_pages bigint, internal_dealloc_pages bigint"
    ),
    "session_space_usage": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, user_alloc_pages bigint, "
        "user_dealloc_pages bigint, internal_alloc_pages bigint, internal_dealloc_pages bigint"
    ),
    "memory_grants": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint, "
        "requested_kb bigint, granted_kb bigint, used_kb bigint, max_used_kb bigint, "
        "wait_time_ms bigint, pool_id bigint, group_id bigint, resource_semaphore_id bigint"
    ),
    "resource_semaphores": (
        "server_id bigint, collected_at timestamp_ntz, pool_id bigint, resource_semaphore_id bigint, "
        "target_kb bigint, total_kb bigint, available_kb bigint, granted_kb bigint, "
        "grantee_count bigint, waiter_count bigint"
    ),
    "workload_groups": (
        "server_id bigint, collected_at timestamp_ntz, group_id bigint, pool_id bigint, "
        "group_name string, max_grant_percent bigint, max_dop bigint"
    ),
    "resource_pools": (
        "server_id bigint, collected_at timestamp_ntz, pool_id bigint, pool_name string, "
        "max_memory_kb bigint, used_memory_kb bigint, target_memory_kb bigint"
    ),
    "cursors": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, cursor_id bigint, "
        "name string, properties string, sql_handle string, statement_start_offset bigint, "
        "statement_end_offset bigint, creation_time timestamp_ntz, is_open boolean, "
        "fetch_status int, dormant_ms bigint"
    ),
    "live_plans": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint, "
        "plan_handle string, statement_start_offset bigint, statement_end_offset bigint, query_plan string"
    ),
    "cached_plans": (
        "server_id bigint, collected_at timestamp_ntz, plan_handle string, statement_start_offset bigint, "
        "statement_end_offset bigint, query_plan string"
    ),
    "input_buffers": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint, "
        "start_time timestamp_ntz, event_type string, event_info string"
    ),
    "databases": (
        "server_id bigint, collected_at timestamp_ntz, database_id bigint, database_name string, "
        "state string, recovery_model string, compatibility_level int, page_verify_option string, "
        "is_read_only boolean, log_reuse_wait string"
    ),
    "ring_buffers": "server_id bigint, collected_at timestamp_ntz, ms_ticks bigint, timestamp bigint, record string",
    "restores": (
        "server_id bigint, restore_id bigint, restore_date timestamp_ntz, destination_database string, "
        "user_name string, restore_type string, backup_id bigint, destination_files array<string>"
    ),
    "session_options": (
        "server_id bigint, collected_at timestamp_ntz, session_id bigint, text_size bigint, language string, "
        "date_format string, date_first int, quoted_identifier boolean, arithabort boolean, "
        "ansi_null_dflt_on boolean, ansi_defaults boolean, ansi_warnings boolean, ansi_padding boolean, "
        "ansi_nulls boolean, concat_null_yields_null boolean, transaction_isolation_level int, "
        "lock_timeout bigint, deadlock_priority int, context_info string"
    ),
    "suspect_pages": (
        "server_id bigint, database_id bigint, database_name string, file_id bigint, page_id bigint, "
        "event_type int, error_count bigint, last_update_date timestamp_ntz"
    ),
    "trace_events": (
        "server_id bigint, event_class int, event_name string, start_time timestamp_ntz, "
        "database_id bigint, database_name string, object_type int, object_name string, "
        "login_name string, application_name string"
    ),
}

SCHEMAS.update(OPTIONAL_SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a telemetry table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_any(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read any table with the schema stored in its Parquet footer (used by the profilers)."""
    return spark.read.parquet(table_path(root, name))
