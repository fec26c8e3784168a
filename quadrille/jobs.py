"""Job registry, grouped by subject."""

from __future__ import annotations

from quadrille.plans.flights import (
    alerts,
    chains,
    cleaning,
    network,
    predictors,
    propagation,
    reports,
    stacks,
    training_tables,
)
from quadrille.plans.flights import features as flight_features
from quadrille.plans.specimens import clusters, records
from quadrille.plans.synonyms import (
    analysis,
    documents,
    incremental,
    raw_text,
    short_texts,
    similarity,
    stripes,
)
from quadrille.plans.synonyms import corpus as ngram_corpus
from quadrille.plans.topics import classifiers, logistic
from quadrille.plans.topics import corpus as post_corpus
from quadrille.plans.topics import features as text_features
from quadrille.streaming import flights as flight_streams
from quadrille.streaming import topics as topic_streams
from quadrille.streaming import words as word_streams

JOB_GROUPS = {
    "word similarity": [
        ngram_corpus.ngram_file_ingest,
        ngram_corpus.ngram_word_summary,
        ngram_corpus.ngram_neighbor_summary,
        ngram_corpus.neighbor_count_sample,
        ngram_corpus.neighbor_count_histogram,
        ngram_corpus.ranking_overlap,
        ngram_corpus.approx_frequent_words,
        ngram_corpus.approx_neighbor_counts,
        stripes.vocabulary_and_basis,
        stripes.cooccurrence_stripes,
        analysis.ngram_file_analysis,
        stripes.stripe_text_roundtrip,
        stripes.stripe_inverted_index,
        stripes.cooccurrence_matrix,
        similarity.similarity_workload_size,
        similarity.synonym_detection,
        similarity.term_similarity_scores,
        similarity.nearest_terms,
        similarity.approx_term_similarity,
        similarity.basis_all_pairs_cosine,
        raw_text.text_to_fivegrams,
        raw_text.window_stripes_from_text,
        raw_text.synonyms_from_raw_text,
        short_texts.short_text_term_cosines,
        documents.document_jaccard_top_pairs,
        documents.similar_document_pairs,
        incremental.word_count_merge,
        incremental.stripe_merge,
        word_streams.stream_word_counts,
    ],
    "flight delays": [
        cleaning.flight_validation,
        cleaning.flight_table_trim,
        reports.flight_delay_profile,
        reports.busiest_routes,
        reports.flight_eda_report,
        reports.delay_cause_means,
        reports.diverted_delay_report,
        reports.diverted_delayed_flights,
        reports.frequently_delayed_flights,
        chains.aircraft_delay_chains,
        reports.approx_delay_quantiles,
        network.airport_pagerank,
        network.least_delay_paths,
        flight_features.previous_delay_features,
        flight_features.route_median_delay,
        flight_features.airport_trailing_delays,
        flight_features.flight_weather_join,
        flight_features.flight_model_table,
        propagation.delay_state_features,
        propagation.delay_probability_network,
        training_tables.feature_column_profile,
        training_tables.binned_delay_features,
        training_tables.weighted_training_table,
        training_tables.indexed_feature_table,
        training_tables.category_one_hot,
        training_tables.feature_auc_ranking,
        training_tables.delay_flag_scorecard,
        predictors.delay_tree_sweep,
        predictors.delay_year_backtest,
        predictors.delay_model_comparison,
        predictors.delay_forest_scores,
        predictors.flight_duration_regression,
        stacks.delay_stack_baseline,
        stacks.delay_stack_network,
        stacks.delay_stack_boosted,
        alerts.delay_alert_tradeoff,
        flight_streams.stream_hourly_delays,
        flight_streams.stream_weather_alerts,
        flight_streams.stream_delay_scoring,
    ],
    "topic classification": [
        post_corpus.post_corpus_load,
        text_features.vocabulary_report,
        text_features.bag_of_words,
        text_features.pruned_vocabulary,
        text_features.char_ngram_vocabulary,
        text_features.word_bigram_counts,
        text_features.normalized_post_text,
        text_features.tfidf_weights,
        classifiers.nearest_training_posts,
        classifiers.knn_topic_sweep,
        classifiers.naive_bayes_topic_sweep,
        classifiers.topic_confusion_matrix,
        classifiers.topic_model_selection,
        logistic.logistic_topic_sweep,
        logistic.bigram_top_features,
        logistic.preprocessing_comparison,
        logistic.l1_vocabulary_sweep,
        logistic.tfidf_topic_classifier,
        logistic.worst_topic_errors,
        logistic.stopword_tfidf_comparison,
        topic_streams.stream_topic_scoring,
    ],
    "specimen clustering": [
        records.mushroom_record_load,
        records.mushroom_feature_covariance,
        records.pca_explained_variance,
        records.pca_projection,
        clusters.kmeans_cluster_profile,
        clusters.mixture_density_fits,
        clusters.mixture_classifier,
        clusters.mixture_budget_search,
    ],
}
