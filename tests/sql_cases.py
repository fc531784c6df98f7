"""Mapping from each job or report that can be expressed in SQL to its reference query."""

from tillwise.plans import (
    directory,
    directory_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    lifecycle,
    lifecycle_sql,
    migrations,
    migrations_sql,
    modelling,
    modelling_sql,
    monitoring,
    monitoring_sql,
    personas,
    personas_sql,
    quality,
    quality_sql,
    replay,
    replay_sql,
    targeting,
    targeting_sql,
    value,
    value_sql,
)
from tillwise.streaming import (
    counts,
    counts_sql,
    health,
    health_sql,
    intake,
    intake_sql,
    profiles,
    profiles_sql,
)

SQL_BY_QUERY = {
    ingest.load_export_files: ingest_sql.EXPORT_LINES_SQL,
    ingest.clean_ticket_lines: ingest_sql.CLEAN_LINES_SQL,
    ingest.harmonise_replay_lines: ingest_sql.HARMONISED_LINES_SQL,
    quality.raw_column_profile: quality_sql.COLUMN_PROFILE_SQL,
    quality.raw_lines_overview: quality_sql.LINES_OVERVIEW_SQL,
    quality.repair_audit: quality_sql.DEFECT_COUNTS_SQL,
    quality.axe_spellings: quality_sql.AXE_SPELLINGS_SQL,
    quality.validate_ticket_lines: quality_sql.LINE_RULES_SQL,
    quality.canonical_card_codes: quality_sql.CARD_CODE_SPELLINGS_SQL,
    quality.split_overlap: quality_sql.SPLIT_OVERLAP_SQL,
    features.build_feature_store: features_sql.FEATURE_STORE_SQL,
    features.build_corrected_feature_store: features_sql.CORRECTED_FEATURE_STORE_SQL,
    features.rfm_features: features_sql.RFM_SQL,
    features.diversity_features: features_sql.DIVERSITY_SQL,
    features.channel_features: features_sql.CHANNEL_MIX_SQL,
    features.market_features: features_sql.MARKET_MIX_SQL,
    features.temporal_features: features_sql.PURCHASE_CADENCE_SQL,
    features.latest_card_attributes: features_sql.LATEST_ATTRIBUTES_SQL,
    features.seasonality_index: features_sql.MONTHLY_TOTAL_INDEX_SQL,
    features.replay_seasonality_index: features_sql.MEAN_LINE_INDEX_SQL,
    features.seasonally_adjusted_lines: features_sql.ADJUSTED_LINES_SQL,
    features.curiosity_index_equal_weights: features_sql.EQUAL_WEIGHT_CURIOSITY_SQL,
    exploration.exploration_report: exploration_sql.SECTION_SIZES_SQL,
    exploration.line_amount_statistics: exploration_sql.LINE_AMOUNT_STATISTICS_SQL,
    exploration.channel_summary: exploration_sql.CHANNEL_SUMMARY_SQL,
    exploration.top_axes_per_channel: exploration_sql.TOP_AXES_PER_CHANNEL_SQL,
    exploration.axe_summary: exploration_sql.AXE_SUMMARY_SQL,
    exploration.top_brands: exploration_sql.TOP_BRANDS_SQL,
    exploration.premium_brands: exploration_sql.PREMIUM_BRANDS_SQL,
    exploration.male_axe_spend: exploration_sql.MALE_AXE_SPEND_SQL,
    exploration.geography_rankings: exploration_sql.PLACE_RANKINGS_SQL,
    exploration.feature_statistics: exploration_sql.FEATURE_STATISTICS_SQL,
    exploration.kpi_histograms: exploration_sql.KPI_HISTOGRAMS_SQL,
    exploration.behaviour_histograms: exploration_sql.BEHAVIOUR_HISTOGRAMS_SQL,
    exploration.card_group_comparisons: exploration_sql.GROUP_COMPARISONS_SQL,
    exploration.generation_profile: exploration_sql.GENERATION_PROFILE_SQL,
    exploration.feature_correlations: exploration_sql.FEATURE_CORRELATIONS_SQL,
    exploration.legacy_segment_profile: exploration_sql.LEGACY_SEGMENT_PROFILE_SQL,
    exploration.behaviour_shares: exploration_sql.TRAIT_SHARES_SQL,
    exploration.curiosity_bands: exploration_sql.CURIOSITY_BANDS_SQL,
    exploration.curiosity_spend_fit: exploration_sql.CURIOSITY_SPEND_FIT_SQL,
    modelling.standardise_features: modelling_sql.STANDARDISED_FEATURES_SQL,
    modelling.assign_segments: modelling_sql.ASSIGNED_SEGMENTS_SQL,
    modelling.segment_validity_indices: modelling_sql.VALIDITY_INDICES_SQL,
    modelling.segment_legacy_agreement: modelling_sql.LEGACY_AGREEMENT_SQL,
    personas.build_persona_cards: personas_sql.PERSONA_CARDS_SQL,
    personas.segment_profiles: personas_sql.SEGMENT_PROFILES_SQL,
    personas.segment_top_axe_brand: personas_sql.FAVOURITES_SQL,
    personas.segment_deltas: personas_sql.SEGMENT_DELTAS_SQL,
    personas.segment_recommendations: personas_sql.RECOMMENDATIONS_SQL,
    personas.segment_radar: personas_sql.RADAR_SQL,
    personas.segment_legacy_crosstab: personas_sql.LEGACY_CROSSTAB_SQL,
    personas.card_view: personas_sql.CARD_RECORDS_SQL,
    replay.replay_migrations: replay_sql.MIGRATION_EVENTS_SQL,
    replay.replay_profile_states: replay_sql.PROFILE_STATES_SQL,
    replay.upsert_replayed_profiles: replay_sql.MERGED_PROFILES_SQL,
    replay.seasonality_effect_on_migrations: replay_sql.CORRECTION_EFFECT_SQL,
    replay.migration_precursor_signals: replay_sql.PRECURSOR_SIGNALS_SQL,
    replay.value_tier_migrations: replay_sql.VALUE_TIER_EVENTS_SQL,
    replay.growing_tenure_migrations: replay_sql.GROWING_TENURE_EVENTS_SQL,
    migrations.migration_matrix: migrations_sql.TRANSITION_COUNTS_SQL,
    migrations.migration_rate_by_origin: migrations_sql.RATE_BY_ORIGIN_SQL,
    migrations.migration_breakdown: migrations_sql.BREAKDOWN_SQL,
    migrations.migration_timeline: migrations_sql.TIMELINE_SQL,
    migrations.card_migration_history: migrations_sql.CARD_HISTORIES_SQL,
    migrations.migration_action_triggers: migrations_sql.CONTACTS_SQL,
    migrations.crm_event_savings: migrations_sql.EVENT_SAVINGS_SQL,
    migrations.crm_campaign_returns: migrations_sql.CAMPAIGN_RETURNS_SQL,
    migrations.top_churn_alerts: migrations_sql.CHURN_ALERTS_SQL,
    migrations.top_downgraded_cards: migrations_sql.COSTLIEST_DOWNGRADES_SQL,
    value.business_kpi_table: value_sql.KPI_TABLE_SQL,
    value.command_center_kpis: value_sql.HEADLINE_METRICS_SQL,
    value.card_lifetime_value: value_sql.CARD_LIFETIME_VALUE_SQL,
    value.segment_lifetime_value: value_sql.SEGMENT_LIFETIME_VALUE_SQL,
    value.segment_revenue_at_risk: value_sql.SEGMENT_REVENUE_AT_RISK_SQL,
    value.revenue_at_risk_summary: value_sql.REVENUE_AT_RISK_SUMMARY_SQL,
    value.lapsed_cards: value_sql.LAPSED_CARDS_SQL,
    value.growth_potential: value_sql.GROWTH_POTENTIAL_SQL,
    value.action_priorities: value_sql.ACTION_PRIORITIES_SQL,
    intake.stream_ticket_intake: intake_sql.ACCEPTED_TICKETS_SQL,
    profiles.stream_profile_updates: profiles_sql.LIVE_PROFILES_SQL,
    profiles.stream_migration_events: profiles_sql.LIVE_EVENTS_SQL,
    counts.stream_daily_migration_counts: counts_sql.DAILY_COUNTS_SQL,
    history.build_monthly_card_totals: history_sql.MONTHLY_TOTALS_SQL,
    history.period_profiles: features_sql.PERIOD_PROFILES_SQL,
    history.monthly_card_retention: history_sql.RETENTION_SQL,
    history.early_warning_signals: history_sql.WARNING_SIGNALS_SQL,
    directory.publish_card_directory: directory_sql.CARD_DIRECTORY_SQL,
    lifecycle.card_segment_fit: lifecycle_sql.CARD_FITS_SQL,
    lifecycle.publish_scoring_model: lifecycle_sql.MODEL_SHEET_SQL,
    health.stream_feed_health: health_sql.HOURLY_METRICS_SQL,
    targeting.build_audience_index: targeting_sql.AUDIENCE_SIZES_SQL,
    targeting.audience_overlaps: targeting_sql.AUDIENCE_OVERLAPS_SQL,
    targeting.select_audience: targeting_sql.SKINCARE_WITHOUT_FRAGRANCE_SQL,
    monitoring.trailing_segments: monitoring_sql.TRAILING_SEGMENTS_SQL,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT_SQL,
    monitoring.segment_flows: monitoring_sql.SEGMENT_FLOWS_SQL,
}
