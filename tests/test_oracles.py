"""Every job with an exact reference SQL must agree with it, on clean and on odd tables.

The odd tables hold nulls, repeated rows, repeated keys and malformed values.
"""

from __future__ import annotations

import pytest

from strata.plans import apps, checkins, credit, crowd, digits, dress, movies, news, roads, text
from strata.session import new_output_dir
from strata.sources import read_table
from strata.streaming import jobs as streams
from tests.oracle import assert_matches


def articles_merged(spark, root):
    return news.upsert_articles(spark, new_output_dir(spark, "articles"), read_table(spark, root, "articles"))


CASES = [
    ("action_log_ingest", news.action_log_ingest, news.ACTION_LOG_SQL),
    ("valid_clicks", news.valid_clicks, news.VALID_CLICKS_SQL),
    ("daily_active_users", news.daily_active_users, news.DAILY_ACTIVE_USERS_SQL),
    ("daily_activity_report", news.daily_activity_report, news.DAILY_ACTIVE_USERS_SQL),
    ("dau_summary", news.dau_summary, news.DAU_SUMMARY_SQL),
    ("user_click_rate", news.user_click_rate, news.USER_CLICK_RATE_SQL),
    ("user_source_interests", news.user_source_interests, news.USER_SOURCE_INTERESTS_SQL),
    ("user_portrait", news.user_portrait, news.USER_PORTRAIT_SQL),
    ("user_channel_interests", news.user_channel_interests, news.USER_CHANNEL_INTERESTS_SQL),
    ("user_retention", news.user_retention, news.USER_RETENTION_SQL),
    ("cell_moves", crowd.cell_moves, crowd.CELL_MOVES_SQL),
    ("home_work_cells", crowd.home_work_cells, crowd.HOME_WORK_CELLS_SQL),
    ("score_bands", credit.score_bands, credit.SCORE_BANDS_SQL),
    ("tag_vocabulary", news.tag_vocabulary, news.TAG_VOCABULARY_SQL),
    ("article_upsert", articles_merged, news.ARTICLE_UPSERT_SQL),
    ("checkin_ingest", checkins.checkin_ingest, checkins.VALID_CHECKINS_SQL),
    ("activity_profile", checkins.activity_profile, checkins.ACTIVITY_PROFILE_SQL),
    ("exploration_report", checkins.exploration_report, checkins.ACTIVITY_PROFILE_SQL),
    ("profile_summary", checkins.profile_summary, checkins.PROFILE_SUMMARY_SQL),
    ("profile_correlation", checkins.profile_correlation, checkins.PROFILE_CORRELATION_SQL),
    ("step_distances", checkins.step_distances, checkins.STEP_DISTANCES_SQL),
    ("time_slots", crowd.time_slots, crowd.TIME_SLOTS_SQL),
    ("slot_visits", crowd.slot_visits, crowd.SLOT_VISITS_SQL),
    ("dominant_cell", crowd.dominant_cell, crowd.DOMINANT_CELL_SQL),
    ("trajectories", crowd.trajectories, crowd.TRAJECTORIES_SQL),
    ("mobility_profile", crowd.mobility_profile, crowd.TRAJECTORIES_SQL),
    ("cell_dictionary", crowd.cell_dictionary, crowd.CELL_DICTIONARY_SQL),
    ("congestion_slots", roads.congestion_slots, roads.CONGESTION_SLOTS_SQL),
    ("congestion_profile", roads.congestion_profile, roads.CONGESTION_PROFILE_SQL),
    ("line_substring_counts", text.line_substring_counts, text.LINE_SUBSTRING_COUNTS_SQL),
    ("category_labels", apps.category_labels, apps.CATEGORY_LABELS_SQL),
    ("app_vocabulary", apps.vocabulary, apps.VOCABULARY_SQL),
    ("app_term_counts", apps.term_counts, apps.TERM_COUNTS_SQL),
    ("app_training_data", apps.training_data, apps.TRAINING_DATA_SQL),
    ("class_pair_datasets", apps.class_pair_datasets, apps.CLASS_PAIR_DATASETS_SQL),
    ("applicant_preview", credit.applicant_preview, credit.APPLICANT_PREVIEW_SQL),
    ("feature_vectors", credit.feature_vectors, credit.FEATURE_VECTORS_SQL),
    ("credit_scoring", credit.scoring, credit.SCORING_SQL),
    ("score_accuracy", credit.score_accuracy, credit.SCORE_ACCURACY_SQL),
    ("score_auc", credit.score_auc, credit.SCORE_AUC_SQL),
    ("bitmaps_ingest", digits.bitmaps_ingest, digits.VALID_BITMAPS_SQL),
    ("cluster_assignment", digits.cluster_assignment, digits.CLUSTER_ASSIGNMENT_SQL),
    ("cluster_contingency", digits.cluster_contingency, digits.CLUSTER_CONTINGENCY_SQL),
    ("clustering_cost", digits.clustering_cost, digits.CLUSTERING_COST_SQL),
    ("dress_cleaning", dress.cleaning, dress.CLEANING_SQL),
    ("dress_features", dress.features, dress.FEATURES_SQL),
    ("baskets_ingest", movies.baskets_ingest, movies.BASKETS_SQL),
    ("title_lookup", movies.title_lookup, movies.TITLE_LOOKUP_SQL),
    ("article_ingest", news.article_ingest, news.ARTICLE_INGEST_SQL),
    ("catalog_ingest", apps.catalog_ingest, apps.CATALOG_INGEST_SQL),
    ("tagged_tokens", apps.tagged_tokens, apps.TAGGED_TOKENS_SQL),
    ("min_max_scale", digits.min_max_scale, digits.MIN_MAX_SCALE_SQL),
    ("standard_scale", digits.standard_scale, digits.STANDARD_SCALE_SQL),
    ("dau_stream_late_cutoff", streams.dau_stream_late_cutoff, news.DAU_LATE_CUTOFF_SQL),
    ("valid_clicks_stream", streams.valid_clicks_stream, news.VALID_CLICKS_SQL),
    ("action_log_incremental", streams.action_log_incremental, news.ACTION_LOG_SQL),
    ("slot_visits_stream", streams.slot_visits_stream, crowd.SLOT_VISITS_SQL),
    ("congestion_stream", streams.congestion_stream, roads.CONGESTION_SLOTS_SQL),
    ("checkin_profile_stream", streams.checkin_profile_stream_upsert, checkins.ACTIVITY_PROFILE_SQL),
]

# Support 0.005 of a few hundred baskets is a count of one or two, where every
# subset of a long basket is frequent; rule mining is checked on larger tables.
MINING_CASES = [
    ("pair_rules", movies.pair_rules, movies.PAIR_RULES_SQL),
    ("rule_titles", movies.rule_titles, movies.RULE_TITLES_SQL),
    ("ratings_ingest", movies.ratings_ingest, movies.RATINGS_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_root, odd_root, which, name, job, sql):
    root = small_root if which == "small" else odd_root
    assert_matches(job(spark, root), root, sql)


@pytest.mark.parametrize("name,job,sql", MINING_CASES, ids=[c[0] for c in MINING_CASES])
def test_mining_matches_reference_sql(spark, data_dir, name, job, sql):
    root = f"{data_dir}/sf0.01"
    assert_matches(job(spark, root), root, sql)
