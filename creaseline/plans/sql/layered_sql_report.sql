SELECT backend, team,
       (SELECT count(*) FROM fact_matches WHERE team IN (team_home, team_away)) AS played,
       (SELECT count(*) FROM fact_matches WHERE team IN (team_home, team_away) AND winner = team)
           AS won,
       (SELECT count(*) FROM fact_matches
        WHERE team IN (team_home, team_away) AND venue IN (SELECT display_title FROM dim_venues))
           AS at_known_venues,
       (SELECT avg(if(team = team_home, team_home_form_5, team_away_form_5)) FROM match_set
        WHERE team IN (team_home, team_away)) AS mean_form,
       (SELECT count(*) FROM upcoming_fixtures WHERE team IN (team_1, team_2)) AS upcoming
FROM (SELECT DISTINCT team_canonical AS team, unnest(['live', 'copy']) AS backend FROM dim_teams)
