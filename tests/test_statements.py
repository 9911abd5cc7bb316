"""Check each job against its DuckDB reference query on typical, edge-case and empty datasets."""

import pytest

from jobsift.plans.cleansing import sql as cleansing_sql
from jobsift.plans.cleansing.postings import (
    cleanse_postings,
    experience_years_from_text,
    standardise_posted_dates,
)
from jobsift.plans.cleansing.work_model import standardise_work_model
from jobsift.plans.dashboard import sql as dashboard_sql
from jobsift.plans.dashboard.charts import (
    chart_bar_series,
    chart_layout,
    dashboard_top_items,
    weekly_chart_movers,
)
from jobsift.plans.dashboard.figures import (
    daily_kpi_history,
    dashboard_kpi_cards,
    dashboard_kpis,
)
from jobsift.plans.dashboard.snapshot import latest_snapshot
from jobsift.plans.dashboard.views import (
    job_detail_lookup,
    job_detail_view,
    job_list_view,
)
from jobsift.plans.documents import sql as documents_sql
from jobsift.plans.documents.compile import json_skip_report
from jobsift.plans.documents.export import label_json_export
from jobsift.plans.history import sql as history_sql
from jobsift.plans.history.presence import (
    applicant_growth,
    daily_posting_churn,
    posting_lifetimes,
)
from jobsift.plans.history.reposts import repost_groups
from jobsift.plans.history.tables import incremental_extract, posting_change_history
from jobsift.plans.ingest import sql as ingest_sql
from jobsift.plans.ingest.landing import (
    dated_landing_overwrite,
    existing_load_keys,
    landing_file_inventory,
    load_dry_run,
)
from jobsift.plans.ingest.loading import backfill_landed_files, load_latest_file
from jobsift.plans.ingest.raw_zone import land_raw_pages
from jobsift.plans.ingest.tables import create_warehouse_tables
from jobsift.plans.labelling import sql as labelling_sql
from jobsift.plans.labelling.prompts import label_request_queue
from jobsift.plans.labelling.replies import label_reply_triage
from jobsift.plans.learning import sql as learning_sql
from jobsift.plans.learning.training_set import build_training_set
from jobsift.plans.market import sql as market_sql
from jobsift.plans.market.careers import (
    experience_by_role,
    role_skill_profile,
    seniority_skill_gaps,
)
from jobsift.plans.market.demand import (
    emerging_skills,
    skill_bundles,
    skill_demand_by_region,
    skill_demand_by_week,
    skill_demand_share,
    skill_pairs,
)
from jobsift.plans.market.employers import (
    benefits_by_company_type,
    company_hiring_profile,
    market_rollup,
)
from jobsift.plans.quality import sql as quality_sql
from jobsift.plans.quality.labels import (
    board_label_crosscheck,
    label_field_coverage,
    repeat_label_agreement,
)
from jobsift.plans.quality.scraping import (
    link_id_audit,
    page_validation_report,
    scrape_funnel,
    scroll_pass_yield,
)
from jobsift.plans.quality.staging import one_to_one_audit, staging_column_profile
from jobsift.plans.vocabulary import sql as vocabulary_sql
from jobsift.plans.vocabulary.conformance import (
    vocabulary_report,
    vocabulary_violations,
)
from jobsift.plans.vocabulary.names import (
    alias_chain_resolution,
    standardise_skill_names,
)
from jobsift.plans.vocabulary.tagging import dictionary_tagging, tagger_evaluation
from jobsift.streaming import sql as streaming_sql
from jobsift.streaming.dashboard import (
    stream_latest_top_companies,
    stream_skill_demand_by_day,
)
from jobsift.streaming.ingest import stream_file_load
from jobsift.streaming.scraping import stream_first_sightings, stream_scrape_progress
from tests.support import assert_matches_sql

STATEMENTS = {
    landing_file_inventory: ingest_sql.LANDING_FILES_SQL,
    existing_load_keys: ingest_sql.ALREADY_STAGED_KEYS_SQL,
    load_dry_run: ingest_sql.DRY_RUN_LOADS_SQL,
    dated_landing_overwrite: ingest_sql.DATED_STORE_SQL,
    load_latest_file: ingest_sql.LATEST_FILE_ROWS_SQL,
    backfill_landed_files: ingest_sql.BACKFILL_GROWTH_SQL,
    land_raw_pages: ingest_sql.RAW_ZONE_PAGES_SQL,
    create_warehouse_tables: ingest_sql.TABLE_SIZES_SQL,
    label_request_queue: labelling_sql.REQUEST_QUEUE_SQL,
    label_reply_triage: labelling_sql.REPLY_VALIDATION_SQL,
    dashboard_top_items: dashboard_sql.TOP_ITEMS_SQL,
    chart_bar_series: dashboard_sql.BAR_SERIES_SQL,
    chart_layout: dashboard_sql.CHART_LAYOUT_SQL,
    weekly_chart_movers: dashboard_sql.WEEKLY_RANK_CHANGES_SQL,
    daily_kpi_history: dashboard_sql.DAILY_KPIS_SQL,
    dashboard_kpis: dashboard_sql.LATEST_KPIS_SQL,
    dashboard_kpi_cards: dashboard_sql.KPI_CARDS_SQL,
    latest_snapshot: dashboard_sql.SNAPSHOT_OVERVIEW_SQL,
    job_list_view: dashboard_sql.POSTING_LIST_SQL,
    job_detail_view: dashboard_sql.POSTING_DETAILS_SQL,
    job_detail_lookup: dashboard_sql.RESOLVED_ROUTES_SQL,
    cleanse_postings: cleansing_sql.CLEAN_POSTINGS_SQL,
    standardise_posted_dates: cleansing_sql.POSTED_DATES_SQL,
    experience_years_from_text: cleansing_sql.REQUIRED_YEARS_SQL,
    standardise_work_model: cleansing_sql.WORK_MODELS_SQL,
    label_field_coverage: quality_sql.FIELD_COVERAGE_SQL,
    repeat_label_agreement: quality_sql.LABEL_AGREEMENT_SQL,
    board_label_crosscheck: quality_sql.CROSSCHECK_SQL,
    page_validation_report: quality_sql.PAGE_STATUS_COUNTS_SQL,
    link_id_audit: quality_sql.LINK_RULES_SQL,
    scrape_funnel: quality_sql.FUNNEL_SQL,
    scroll_pass_yield: quality_sql.SCROLL_PASS_YIELDS_SQL,
    staging_column_profile: quality_sql.COLUMN_PROFILE_SQL,
    one_to_one_audit: quality_sql.JOIN_CARDINALITY_SQL,
    posting_lifetimes: history_sql.LIFETIMES_SQL,
    daily_posting_churn: history_sql.CHURN_SQL,
    applicant_growth: history_sql.APPLICANT_TRENDS_SQL,
    repost_groups: history_sql.REPOST_GROUPS_SQL,
    incremental_extract: history_sql.EXTRACTED_ROWS_SQL,
    posting_change_history: history_sql.POSTING_VERSIONS_SQL,
    vocabulary_violations: vocabulary_sql.VIOLATIONS_SQL,
    vocabulary_report: vocabulary_sql.CONFORMANCE_SQL,
    standardise_skill_names: vocabulary_sql.STANDARD_SKILLS_SQL,
    alias_chain_resolution: vocabulary_sql.RENAMED_SKILLS_SQL,
    dictionary_tagging: vocabulary_sql.DICTIONARY_TAGS_SQL,
    tagger_evaluation: vocabulary_sql.TAGGER_SCORES_SQL,
    role_skill_profile: market_sql.TOP_SKILLS_BY_ROLE_SQL,
    seniority_skill_gaps: market_sql.NEXT_LEVEL_SKILLS_SQL,
    experience_by_role: market_sql.EXPERIENCE_PERCENTILES_SQL,
    skill_demand_share: market_sql.DEMAND_SHARES_SQL,
    skill_demand_by_week: market_sql.WEEKLY_DEMAND_SQL,
    skill_demand_by_region: market_sql.REGIONAL_DEMAND_SQL,
    emerging_skills: market_sql.SKILL_TRENDS_SQL,
    skill_pairs: market_sql.SKILL_PAIRS_SQL,
    skill_bundles: market_sql.FREQUENT_SKILL_SETS_SQL,
    company_hiring_profile: market_sql.HIRING_PROFILES_SQL,
    benefits_by_company_type: market_sql.OFFERED_BENEFITS_SQL,
    market_rollup: market_sql.MARKET_CUBE_SQL,
    json_skip_report: documents_sql.SKIPPED_FILES_SQL,
    label_json_export: documents_sql.LABEL_DOCUMENTS_SQL,
    build_training_set: learning_sql.TRAINING_EXAMPLES_SQL,
    stream_skill_demand_by_day: streaming_sql.DAILY_DEMAND_SQL,
    stream_latest_top_companies: streaming_sql.COMPANY_CHART_SQL,
    stream_file_load: streaming_sql.ADDED_KEYS_SQL,
    stream_first_sightings: streaming_sql.FIRST_SIGHTINGS_SQL,
    stream_scrape_progress: streaming_sql.HOURLY_PROGRESS_SQL,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, STATEMENTS[job])
