"""Every job with an exact statement in SQL equals that SQL, on clean and odd data.

The odd copy of the tables holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same
from mobiflow.plans import analytics, exports, flows, landing, metro, streams, studies, supply
from mobiflow.plans import analytics_sql, flows_sql, landing_sql, metro_sql, streams_sql, studies_sql, supply_sql

PAIRS = [
    (flows.od_monthly_home, flows_sql.MONTHLY_HOME_FLOWS),
    (flows.od_monthly_daytime, flows_sql.MONTHLY_DAYTIME_FLOWS),
    (flows.od_monthly_legacy, flows_sql.MONTHLY_LEGACY_FLOWS),
    (flows.od_monthly_legacy_taxonomy, flows_sql.MONTHLY_LEGACY_TAXONOMY_FLOWS),
    (flows.od_shard_home, flows_sql.SHARD_HOME_FLOWS),
    (flows.od_shard_daytime, flows_sql.SHARD_DAYTIME_FLOWS),
    (flows.od_unaggregated, flows_sql.UNAGGREGATED_ENTRIES),
    (flows.visitor_map_merge, flows_sql.MERGED_VISITOR_MAPS),
    (flows.visitor_map_text, flows_sql.JOINED_MAP_TEXT),
    (flows.visitor_map_explode, flows_sql.VISITOR_MAP_ENTRIES),
    (flows.visitor_map_rejects, flows_sql.VISITOR_MAP_REJECTS),
    (flows.od_quarantine, flows_sql.QUARANTINED_ROWS),
    (flows.patterns_scan, flows_sql.PATTERN_ROWS),
    (flows.patterns_complete, flows_sql.COMPLETE_PATTERN_ROWS),
    (flows.naics_categories, flows_sql.NAICS_CATEGORIES),
    (flows.naics_categories_legacy, flows_sql.NAICS_CATEGORIES_LEGACY),
    (flows.geoid_normalize, flows_sql.NORMALIZED_GEOIDS),
    (flows.unmapped_industries, flows_sql.UNMAPPED_INDUSTRIES),
    (flows.file_months, flows_sql.FILE_MONTHS),
    (flows.late_pattern_rows, flows_sql.LATE_PATTERN_ROWS),
    (flows.duplicate_pattern_lines, flows_sql.DUPLICATE_PATTERN_LINES),
    (metro.msa_population, metro_sql.AREA_POPULATION),
    (metro.msa_eligible_counties, metro_sql.ELIGIBLE_COUNTIES),
    (metro.msa_top_n, metro_sql.TOP_AREAS),
    (metro.msa_unmatched, metro_sql.UNMATCHED_AREAS),
    (metro.msa_county_lookup, metro_sql.COUNTY_LOOKUP),
    (metro.crosswalk_county_conflicts, metro_sql.COUNTY_CONFLICTS),
    (metro.msa_population_change, metro_sql.POPULATION_CHANGE),
    (metro.od_intra_msa, metro_sql.INTRA_MSA_HOME_FLOWS),
    (metro.od_intra_msa_daytime, metro_sql.INTRA_MSA_DAYTIME_FLOWS),
    (metro.msa_coverage, metro_sql.INTRA_MSA_COVERAGE),
    (metro.msa_category_mix, metro_sql.INTRA_MSA_CATEGORY_MIX),
    (metro.intra_msa_share, metro_sql.INTRA_MSA_SHARE),
    (metro.msa_flow_matrix, metro_sql.AREA_FLOW_MATRIX),
    (metro.county_flow_matrix, metro_sql.COUNTY_FLOW_MATRIX),
    (supply.places_scan, supply_sql.PLACE_ROWS),
    (supply.block_group_geometry_check, supply_sql.GEOMETRY_PROBLEMS),
    (supply.poi_categorized, supply_sql.CATEGORIZED_PLACES),
    (supply.poi_in_polygon, supply_sql.POINTS_IN_BLOCK_GROUPS),
    (supply.poi_category_counts, supply_sql.BLOCK_GROUP_CATEGORY_COUNTS),
    (supply.poi_totals, supply_sql.BLOCK_GROUP_TOTALS),
    (supply.poi_totals_legacy, supply_sql.BLOCK_GROUP_TOTALS_LEGACY),
    (supply.poi_counts_by_shard, supply_sql.BLOCK_GROUP_COUNTS_BY_FILE),
    (supply.poi_unmatched, supply_sql.UNMATCHED_PLACES),
    (supply.poi_relisted, supply_sql.RELISTED_PLACES),
    (supply.block_groups_without_pois, supply_sql.EMPTY_BLOCK_GROUPS),
    (supply.block_group_centroids, supply_sql.BLOCK_GROUP_CENTROIDS),
    (supply.msa_place_supply, supply_sql.METRO_PLACE_SUPPLY),
    (analytics.destination_inflow, analytics_sql.DESTINATION_INFLOW),
    (analytics.origin_outflow, analytics_sql.ORIGIN_OUTFLOW),
    (analytics.top_destinations_per_origin, analytics_sql.TOP_DESTINATIONS_PER_ORIGIN),
    (analytics.top_destinations, analytics_sql.TOP_DESTINATIONS),
    (analytics.od_month_over_month, analytics_sql.MONTH_OVER_MONTH),
    (analytics.reciprocal_flows, analytics_sql.RECIPROCAL_FLOWS),
    (analytics.cbg_flow_balance, analytics_sql.FLOW_BALANCE),
    (analytics.flow_distance_by_category, analytics_sql.DISTANCE_BY_CATEGORY),
    (analytics.origin_radius_of_gyration, analytics_sql.RADIUS_OF_GYRATION),
    (analytics.od_home_daytime_compare, analytics_sql.HOME_DAYTIME_COMPARE),
    (analytics.visits_per_place, analytics_sql.VISITS_PER_PLACE),
    (analytics.flow_reconciliation, analytics_sql.FLOW_RECONCILIATION),
    (analytics.flow_distance_bands, analytics_sql.DISTANCE_BANDS),
    (analytics.destination_catchment_radius, analytics_sql.CATCHMENT_RADIUS),
    (landing.landing_manifest, landing_sql.PATTERNS_MANIFEST),
    (landing.dataset_summary, landing_sql.PRODUCT_SUMMARY),
    (landing.late_deliveries, landing_sql.LATE_FILES),
    (exports.od_monthly_export, flows_sql.MONTHLY_HOME_EXPORT),
    (exports.od_monthly_from_shards, flows_sql.MONTHLY_HOME_FLOWS),
    (exports.home_flow_table, flows_sql.MONTHLY_HOME_FLOWS),
    (exports.daytime_flow_table, flows_sql.MONTHLY_DAYTIME_FLOWS),
    (exports.intra_metro_table, metro_sql.INTRA_MSA_HOME_FLOWS),
    (exports.home_flow_files, flows_sql.SHARD_HOME_FLOWS),
    (exports.daytime_flow_files, flows_sql.SHARD_DAYTIME_FLOWS),
    (exports.place_count_files, supply_sql.BLOCK_GROUP_COUNTS_BY_FILE),
    (exports.write_poi_totals, supply_sql.BLOCK_GROUP_TOTALS),
    (studies.travel_beyond_nearest, studies_sql.TRAVEL_BEYOND_NEAREST),
    (exports.mobility_release, studies_sql.RELEASED_FLOWS),
    (studies.trade_areas, studies_sql.TRADE_AREAS),
    (studies.same_place_growth, studies_sql.SAME_PLACE_GROWTH),
    (studies.service_access, studies_sql.SERVICE_ACCESS),
    (studies.metro_travel_table, studies_sql.METRO_TRAVEL),
    (streams.incremental_ingest, streams_sql.INGEST_LEDGER),
    (streams.od_monthly_incremental, streams_sql.LANDED_MONTHLY_HOME_FLOWS),
    (streams.poi_totals_incremental, streams_sql.LANDED_BLOCK_GROUP_TOTALS),
    (streams.od_monthly_stream, flows_sql.MONTHLY_HOME_FLOWS),
    (streams.poi_totals_stream, supply_sql.BLOCK_GROUP_TOTALS),
    (streams.deliveries_by_month_stream, streams_sql.DELIVERIES_BY_MONTH),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql_small(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
