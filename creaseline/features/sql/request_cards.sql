SELECT request_id, labels[1] AS home_form, labels[2] AS away_form,
       coalesce((day - home_last_day)::VARCHAR, 'n/a') AS home_rest,
       coalesce((day - away_last_day)::VARCHAR, 'n/a') AS away_rest,
       format('{} / {} ({})', meetings_won, meetings, labels[3]) AS h2h_record,
       labels[4] AS venue_rate
FROM (SELECT *,
             [coalesce(printf('%.1f%%', round_even(per_mille, 0) / 10), 'n/a')
              FOR per_mille IN [1000 * list_avg(home_results), 1000 * list_avg(away_results),
                                1000 * meetings_won / nullif(meetings, 0),
                                1000 * at_venue_won / nullif(at_venue_labelled, 0)]] AS labels
      FROM prior_records
      WHERE request_id IS NOT NULL)
