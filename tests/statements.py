"""Built-in jobs that have an exact SQL equivalent, paired with their reference queries."""

from tallyworks.plans.cells import jobs as cell_jobs
from tallyworks.plans.cells import sql as cell_sql
from tallyworks.plans.cells import steps as cell_steps
from tallyworks.plans.index import jobs as index_jobs
from tallyworks.plans.index import sql as index_sql
from tallyworks.plans.index import steps as index_steps
from tallyworks.plans.ratings import jobs as rating_jobs
from tallyworks.plans.ratings import sql as rating_sql
from tallyworks.plans.ratings import steps as rating_steps
from tallyworks.plans.traffic import jobs as traffic_jobs
from tallyworks.plans.traffic import sql as traffic_sql
from tallyworks.plans.traffic import steps as traffic_steps

JOBS_WITH_SQL = [
    (traffic_jobs.traffic_totals, traffic_sql.PHONE_TOTALS),
    (traffic_jobs.traffic_log_validation, traffic_sql.MALFORMED_LINES),
    (traffic_jobs.traffic_load_records, traffic_sql.TYPED_RECORDS),
    (traffic_jobs.traffic_daily_merge, traffic_sql.DAILY_TOTALS),
    (traffic_jobs.traffic_file_audit, traffic_sql.FILE_AUDIT),
    (traffic_jobs.traffic_top_phones_daily, traffic_sql.TOP_PHONES_BY_TRAFFIC),
    (traffic_jobs.traffic_site_rollup, traffic_sql.SITE_ROLLUP),
    (traffic_jobs.traffic_sessions, traffic_sql.SESSIONS),
    (traffic_jobs.traffic_quota_crossing, traffic_sql.QUOTA_CROSSINGS),
    (traffic_jobs.traffic_station_peaks, traffic_sql.STATION_PEAKS),
    (traffic_jobs.traffic_station_handovers, traffic_sql.STATION_HANDOVERS),
    (traffic_jobs.traffic_usage_spikes, traffic_sql.USAGE_SPIKES),
    (traffic_jobs.traffic_totals_to_cells, traffic_sql.USAGE_CELLS),
    (traffic_jobs.phone_device_groups, traffic_sql.DEVICE_GROUPS),
    (traffic_jobs.stream_traffic_totals, traffic_sql.PHONE_TOTALS_WITH_LINES),
    (traffic_jobs.stream_station_hourly, traffic_sql.STATION_HOURS),
    (traffic_jobs.stream_traffic_dedup, traffic_sql.DISTINCT_LINE_TOTALS),
    (traffic_steps.exported_log, traffic_sql.LOG_LINES),
    (traffic_steps.line_fields, traffic_sql.LINE_FIELDS),
    (traffic_steps.parsed_measures, traffic_sql.PARSED_MEASURES),
    (traffic_steps.billed_fields, traffic_sql.BILLED_FIELDS),
    (traffic_steps.line_sizes, traffic_sql.LINE_SIZES),
    (traffic_steps.phone_sums, traffic_sql.PHONE_SUMS),
    (traffic_steps.sorted_totals, traffic_sql.PHONE_TOTALS),
    (traffic_steps.total_lines, traffic_sql.TOTAL_LINES),
    (rating_jobs.rating_external_tables, rating_sql.FEED_TABLES),
    (rating_jobs.rating_data_dictionary, rating_sql.DATA_DICTIONARY),
    (rating_jobs.rating_report_from_text, rating_sql.ANSWERS_FROM_FEED),
    (rating_jobs.rating_by_age, rating_sql.RATING_BY_AGE),
    (rating_jobs.top_rated_movies, rating_sql.TOP_RATED),
    (rating_jobs.top_rater_favourites, rating_sql.TOP_RATER_FAVOURITES),
    (rating_jobs.segment_favourites, rating_sql.SEGMENT_FAVOURITES),
    (rating_jobs.rating_feed_merge, rating_sql.MERGED_RATINGS),
    (rating_jobs.viewer_feed_merge, rating_sql.MERGED_VIEWERS),
    (rating_jobs.rating_integrity_audit, rating_sql.INTEGRITY_AUDIT),
    (rating_jobs.movie_rating_summary, rating_sql.MOVIE_SUMMARY),
    (rating_jobs.rating_demographic_cube, rating_sql.DEMOGRAPHIC_CUBE),
    (rating_jobs.top_rated_per_genre, rating_sql.TOP_PER_GENRE),
    (rating_jobs.movie_rating_gap, rating_sql.RATING_GAP),
    (rating_jobs.movie_rating_history, rating_sql.RATING_HISTORY),
    (rating_jobs.viewer_cohort_retention, rating_sql.COHORT_RETENTION),
    (rating_jobs.viewer_favourites, rating_sql.VIEWER_FAVOURITES),
    (rating_jobs.movie_similarity, rating_sql.SIMILAR_MOVIES),
    (rating_jobs.movie_walk_rank, rating_sql.WALK_RANK),
    (rating_jobs.rating_dense_core, rating_sql.K_CORE),
    (rating_jobs.rating_bias_fit, rating_sql.ADJUSTED_MEANS),
    (rating_jobs.stream_top_rated_movies, rating_sql.TOP_RATED_BY_SEX),
    (rating_jobs.stream_trending_movies, rating_sql.TRENDING_MOVIES),
    (rating_steps.delivered_users, rating_sql.FEED_USERS),
    (rating_steps.delivered_movies, rating_sql.FEED_MOVIES),
    (rating_steps.exported_ratings, rating_sql.ALL_RATINGS),
    (rating_steps.featured_ratings, rating_sql.FEATURED_RATINGS),
    (rating_steps.ratings_with_viewers, rating_sql.RATINGS_WITH_VIEWERS),
    (rating_steps.ratings_by_men, rating_sql.RATINGS_BY_MEN),
    (rating_steps.ratings_by_women, rating_sql.RATINGS_BY_WOMEN),
    (rating_steps.mean_per_movie, rating_sql.MEAN_PER_MOVIE),
    (rating_steps.count_per_user, rating_sql.COUNT_PER_USER),
    (rating_steps.often_rated_by_men, rating_sql.OFTEN_RATED_BY_MEN),
    (rating_steps.labelled_means, rating_sql.LABELLED_MEANS),
    (rating_steps.titled_means, rating_sql.MEANS_WITH_TITLES),
    (rating_steps.most_active_woman, rating_sql.MOST_ACTIVE_WOMAN),
    (rating_steps.highest_ratings, rating_sql.HIGHEST_RATINGS),
    (rating_steps.means_of_highest_ratings, rating_sql.MEANS_OF_HIGHEST_RATINGS),
    (cell_jobs.cells_lifecycle, cell_sql.LIFECYCLE_STAGES),
    (cell_jobs.cells_evolution, cell_sql.EVOLUTION_STAGES),
    (cell_jobs.cells_upsert, cell_sql.UPSERTED_CELLS),
    (cell_jobs.cells_put_rows, cell_sql.SHEET_OUTCOMES),
    (cell_jobs.cells_delete, cell_sql.UNDELETED_CELLS),
    (cell_jobs.cells_retain_versions, cell_sql.RETAINED_VERSIONS),
    (cell_jobs.cells_change_feed, cell_sql.NET_CHANGES),
    (cell_jobs.cells_serve_calls, cell_sql.SERVED_CALLS),
    (cell_jobs.cells_scan_report, cell_sql.SCAN_REPORT),
    (cell_jobs.cells_rows, cell_sql.ASSEMBLED_ROWS),
    (cell_jobs.cells_get, cell_sql.GET_RESULTS),
    (cell_jobs.cells_get_as_of, cell_sql.GET_RESULTS_AS_OF),
    (cell_jobs.cells_value_history, cell_sql.VALUE_HISTORY),
    (cell_jobs.cells_column_profile, cell_sql.COLUMN_PROFILE),
    (cell_jobs.cells_utf8_export, cell_sql.UTF8_EXPORT),
    (cell_jobs.cells_to_student_table, cell_sql.STUDENT_TABLE),
    (cell_jobs.class_score_ranking, cell_sql.CLASS_RANKING),
    (cell_jobs.student_score_model, cell_sql.MARK_ESTIMATES),
    (cell_jobs.stream_cells_apply, cell_sql.REPLAYED_CELLS),
    (cell_steps.created_table, cell_sql.DECLARED_CELLS),
    (cell_steps.scanned_cells, cell_sql.CURRENT_CELLS),
    (cell_steps.printed_cells, cell_sql.FORMATTED_CELLS),
    (cell_steps.encoded_cells, cell_sql.ENCODED_CELLS),
    (cell_steps.table_with_added_scores, cell_sql.CURRENT_INFO_AND_ALL_SCORES),
    (cell_steps.table_with_dropped_info, cell_sql.CURRENT_SCORES),
    (cell_steps.dropped_table_receipt, cell_sql.DROP_SUMMARY),
    (index_jobs.index_whole_files, index_sql.WHOLE_FILE_INDEX),
    (index_jobs.index_lines, index_sql.LINE_INDEX),
    (index_jobs.index_documents_only, index_sql.DOCUMENT_INDEX),
    (index_jobs.index_path_patterns, index_sql.FILE_AND_PATTERN_INDEXES),
    (index_jobs.scan_file_manifest, index_sql.FILE_MANIFEST),
    (index_jobs.index_term_frequencies, index_sql.POSTINGS),
    (index_jobs.index_posting_lists, index_sql.POSTING_LISTS),
    (index_jobs.index_union_corpora, index_sql.COMBINED_CORPUS_POSTINGS),
    (index_jobs.index_folded_terms, index_sql.FOLDED_TERMS),
    (index_jobs.index_positions, index_sql.WORD_POSITIONS),
    (index_jobs.index_vocabulary, index_sql.VOCABULARY),
    (index_jobs.index_update, index_sql.CHANGED_POSTINGS),
    (index_jobs.index_read_back, index_sql.READABLE_POSTINGS),
    (index_jobs.search_all_words, index_sql.ALL_WORD_MATCHES),
    (index_jobs.search_phrase, index_sql.PHRASE_MATCHES),
    (index_jobs.search_ranked, index_sql.RANKED_DOCUMENTS),
    (index_jobs.search_completions, index_sql.COMPLETIONS),
    (index_jobs.document_keywords, index_sql.KEYWORDS),
    (index_jobs.stream_index_updates, index_sql.UPDATED_POSTINGS),
    (index_steps.tree_lines, index_sql.TREE_LINES),
    (index_steps.tree_files, index_sql.TREE_FILES),
    (index_steps.document_ids, index_sql.DOCUMENT_IDS),
    (index_steps.files_on_one_line, index_sql.SINGLE_LINE_FILES),
    (index_steps.words_with_documents, index_sql.WORDS_WITH_DOCUMENTS),
    (index_steps.line_tokens, index_sql.LINE_TOKENS),
    (index_steps.line_postings, index_sql.LINE_POSTINGS),
    (index_steps.nested_postings, index_sql.NESTED_POSTINGS),
    (index_steps.printed_postings, index_sql.FORMATTED_POSTINGS),
    (index_steps.gathered_postings, index_sql.LINE_POSTING_LISTS),
    (index_steps.postings_as_text, index_sql.POSTINGS_AS_TEXT),
    (index_steps.postings_of_both_readings, index_sql.LINE_AND_FILE_POSTINGS),
]
