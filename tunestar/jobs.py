"""Every job by name, for the command line: ``python -m tunestar run <job> <root>``."""

from tunestar.plans import absence, analytics, approx, history, lake, late_songs, listening, quality, recommendations, relational, serving, warehouse
from tunestar.streaming import jobs as streams

JOBS = {
    f.__name__ if not f.__name__.endswith("_query") else f.__name__[: -len("_query")]: f
    for f in [
        warehouse.staging_events, warehouse.staging_songs,
        lake.lake_songs, lake.lake_artists, lake.lake_users, lake.lake_time, lake.lake_songplays,
        lake.lake_songplays_literal, lake.lake_load, lake.lake_load_year_folders, lake.lake_table_readback,
        relational.relational_songs, relational.relational_artists, relational.relational_users,
        relational.relational_time, relational.relational_songplays, relational.relational_load,
        relational.relational_incremental_load,
        warehouse.warehouse_songs, warehouse.warehouse_artists, warehouse.warehouse_users,
        warehouse.warehouse_time, warehouse.warehouse_time_literal, warehouse.warehouse_songplays,
        warehouse.warehouse_load, warehouse.warehouse_repeat_load, warehouse.erase_users,
        serving.serving_event_extract, serving.event_extract_csv, serving.serving_by_session,
        serving.serving_by_user_session, serving.serving_by_song, serving.serving_load,
        serving.song_at_session_item_query, serving.user_session_playlist_query, serving.song_listeners_query,
        analytics.top_locations, analytics.top_user_agents, analytics.top_users, analytics.top_user_songs,
        analytics.plays_by_weekday, analytics.plays_by_hour, analytics.catalogue_match_rate,
        analytics.unmatched_top_songs, analytics.top_browsers, analytics.plays_by_month, analytics.top_artists,
        analytics.most_active_users, analytics.warehouse_top_songs, analytics.top_songs,
        analytics.daily_active_users, analytics.users_on_both_levels, analytics.session_playlists,
        analytics.user_engagement, analytics.level_changes, analytics.session_gaps,
        recommendations.song_recommendations, listening.song_listening_time, listening.complete_songplays,
        listening.listening_cube, history.user_history_load, late_songs.late_songs_load, absence.absence_forecast,
        quality.late_arrival_report, quality.duplicate_events_report, quality.shared_sessions,
        quality.event_quarantine, quality.input_file_manifest, quality.artist_location_conflicts,
        quality.song_record_conflicts, quality.star_not_null_check, quality.star_key_conflicts,
        approx.approx_daily_active_users, approx.approx_listeners_per_artist,
        approx.approx_session_length_quantiles, approx.approx_top_songs,
        streams.play_ingest_stream, streams.user_dimension_stream, streams.daily_plays_stream,
    ]
}
