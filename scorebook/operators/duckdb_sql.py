"""Independent statements of the queries in DuckDB SQL, used to test the Spark jobs.

They run over the tables registered as views under their own names
(``match_docs``, ``team_map``, ``venue_map``, ``match_files``) and work from
flat rows produced with DuckDB's own list functions and window functions, so
they check the Spark plans (which work on arrays inside the document row)
rather than repeat them. Each constant is named for what it computes.
"""

from __future__ import annotations

# Deliveries in document order with the first wicket and first fielder and the
# five people resolved in the document's registry.
_DELIVERIES = """
inn AS (
  SELECT match_id, info, inning_num, innings[inning_num] AS inn
  FROM (SELECT match_id, info, innings, unnest(range(1, len(innings) + 1)) AS inning_num FROM match_docs)
  WHERE innings[inning_num].overs IS NOT NULL
), ov AS (
  SELECT match_id, info, inning_num, inn.team AS batting_team, inn.declared AS declared, over_idx,
         inn.overs[over_idx] AS o
  FROM (SELECT *, unnest(range(1, len(inn.overs) + 1)) AS over_idx FROM inn)
), dl0 AS (
  SELECT match_id, info, inning_num, batting_team, declared, over_idx, o.over AS over, ball,
         o.deliveries[ball] AS d
  FROM (SELECT *, unnest(range(1, len(o.deliveries) + 1)) AS ball FROM ov)
), dl AS (
  SELECT match_id, CAST(inning_num AS INTEGER) AS inning_num, match_id || '_' || inning_num AS innings_id,
         row_number() OVER (PARTITION BY match_id, inning_num ORDER BY over_idx, ball) AS innings_row_id,
         over, CAST(ball AS BIGINT) AS ball, batting_team, declared,
         d.batter AS batter, d.bowler AS bowler, d.non_striker AS non_striker,
         d.runs.batter AS batter_runs, d.runs.extras AS extras, d.runs.total AS total_runs,
         d.extras.byes AS byes, d.extras.legbyes AS legbyes, d.extras.wides AS wides,
         d.extras.noballs AS noballs, d.extras.penalty AS penalty, d.wickets AS wickets,
         d.wickets[1].kind AS kind, d.wickets[1].player_out AS player_out,
         d.wickets[1].fielders[1].name AS fielder,
         info.registry.people AS people, info
  FROM dl0
), dp AS (
  SELECT *,
    CASE WHEN map_contains(people, batter) THEN batter END AS batter_name,
    CASE WHEN map_contains(people, batter) THEN people[batter] END AS batter_id,
    CASE WHEN map_contains(people, bowler) THEN bowler END AS bowler_name,
    CASE WHEN map_contains(people, bowler) THEN people[bowler] END AS bowler_id,
    CASE WHEN map_contains(people, non_striker) THEN non_striker END AS non_striker_name,
    CASE WHEN map_contains(people, non_striker) THEN people[non_striker] END AS non_striker_id,
    CASE WHEN coalesce(contains(lower(kind), 'retired'), false) THEN NULL
         WHEN map_contains(people, player_out) THEN player_out END AS player_out_name,
    CASE WHEN coalesce(contains(lower(kind), 'retired'), false) THEN NULL
         WHEN map_contains(people, player_out) THEN people[player_out] END AS player_out_id,
    CASE WHEN map_contains(people, fielder) THEN fielder END AS fielder_name,
    CASE WHEN map_contains(people, fielder) THEN people[fielder] END AS fielder_id
  FROM dl
), we AS (
  SELECT match_id, inning_num, innings_row_id, over, ball, people, wpos, wickets[wpos] AS w
  FROM (SELECT *, unnest(range(1, len(wickets) + 1)) AS wpos FROM dl)
)"""

# Lookups: exact repeats count once; a key with two distinct rows stays unmapped.
_LOOKUPS = """
tm AS (
  SELECT team_name, any_value(team_name_map) AS team_name_map, any_value(league) AS league
  FROM (SELECT DISTINCT league, team_name, team_name_map FROM team_map)
  GROUP BY team_name HAVING count(*) = 1
), vm AS (
  SELECT venue, any_value(ground) AS ground, any_value(city) AS city, any_value(country) AS country
  FROM (SELECT DISTINCT venue, ground, city, country, capacity FROM venue_map)
  GROUP BY venue HAVING count(*) = 1
)"""

# Canonical match results, one row per document.
_RESULTS = """
mr0 AS (
  SELECT match_id, TRY_CAST(info.dates[1] AS DATE) AS start_date,
         TRY_CAST(split_part(info.season, '/', 1) AS BIGINT) AS season,
         info.event.name AS event, info.teams[1] AS t1, info.teams[2] AS t2,
         info.outcome.winner AS w, info.outcome.result AS result
  FROM match_docs
), mr AS (
  SELECT mr0.match_id, start_date, season, event, result,
         coalesce(a.team_name_map, t1) AS team_01, coalesce(b.team_name_map, t2) AS team_02,
         coalesce(c.team_name_map, w) AS winner
  FROM mr0 LEFT JOIN tm a ON a.team_name = t1 LEFT JOIN tm b ON b.team_name = t2
       LEFT JOIN tm c ON c.team_name = w
), mt AS (
  SELECT DISTINCT match_id, start_date, season, event, result, winner, team
  FROM (SELECT *, unnest([team_01, team_02]) AS team FROM mr) WHERE team IS NOT NULL
)"""

INNINGS_SCORECARD_SQL = f"""
WITH {_DELIVERIES}
SELECT match_id, inning_num, batting_team,
  sum(coalesce(total_runs, 0)) AS runs,
  sum(len(list_filter(coalesce(wickets, []), lambda x: x.kind IS NOT NULL AND NOT contains(lower(x.kind), 'retired')))) AS wickets,
  sum(CASE WHEN coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0 THEN 1 ELSE 0 END) AS legal_balls,
  sum(coalesce(extras, 0)) AS extras, sum(coalesce(byes, 0)) AS byes, sum(coalesce(legbyes, 0)) AS legbyes,
  sum(coalesce(wides, 0)) AS wides, sum(coalesce(noballs, 0)) AS noballs, sum(coalesce(penalty, 0)) AS penalty,
  coalesce(any_value(declared), false) AS declared
FROM dl GROUP BY match_id, inning_num, batting_team
"""

SEASON_SUMMARY_SQL = f"""
WITH {_DELIVERIES},
m AS (SELECT match_id, TRY_CAST(split_part(info.season, '/', 1) AS BIGINT) AS season, info.match_type AS match_type
      FROM match_docs),
d AS (
  SELECT match_id, count(*) AS deliveries, sum(coalesce(total_runs, 0)) AS runs,
    sum(len(list_filter(coalesce(wickets, []), lambda x: x.kind IS NOT NULL AND NOT contains(lower(x.kind), 'retired')))) AS wickets,
    sum(CASE WHEN batter_runs = 4 THEN 1 ELSE 0 END) AS fours, sum(CASE WHEN batter_runs >= 6 THEN 1 ELSE 0 END) AS sixes
  FROM dl GROUP BY match_id)
SELECT season, match_type, count(*) AS matches, coalesce(sum(deliveries), 0) AS deliveries,
  coalesce(sum(runs), 0) AS runs, coalesce(sum(wickets), 0) AS wickets, coalesce(sum(fours), 0) AS fours,
  coalesce(sum(sixes), 0) AS sixes
FROM m LEFT JOIN d USING (match_id) GROUP BY season, match_type
"""

POINTS_TABLE_SQL = f"""
WITH {_LOOKUPS}, {_RESULTS}
SELECT event, season, team, count(*) AS played,
  sum(CASE WHEN winner = team THEN 1 ELSE 0 END) AS won,
  sum(CASE WHEN winner IS NOT NULL AND winner <> team THEN 1 ELSE 0 END) AS lost,
  sum(CASE WHEN winner IS NULL AND result = 'tie' THEN 1 ELSE 0 END) AS tied,
  sum(CASE WHEN winner IS NULL AND result = 'draw' THEN 1 ELSE 0 END) AS drawn,
  sum(CASE WHEN winner IS NULL AND coalesce(result NOT IN ('tie', 'draw'), true) THEN 1 ELSE 0 END) AS no_result,
  2 * sum(CASE WHEN winner = team THEN 1 ELSE 0 END)
    + sum(CASE WHEN winner IS NULL THEN 1 ELSE 0 END) AS points
FROM mt WHERE event IS NOT NULL GROUP BY event, season, team
"""

TEAM_SEASON_RECORD_SQL = f"""
WITH {_LOOKUPS}, {_RESULTS}
SELECT season, team, count(*) AS played,
  sum(CASE WHEN winner = team THEN 1 ELSE 0 END) AS won,
  sum(CASE WHEN winner IS NOT NULL AND winner <> team THEN 1 ELSE 0 END) AS lost,
  sum(CASE WHEN winner IS NULL THEN 1 ELSE 0 END) AS no_decision
FROM mt GROUP BY season, team
"""

HEAD_TO_HEAD_SQL = f"""
WITH {_LOOKUPS}, {_RESULTS}
SELECT least(team_01, team_02) AS team_a, greatest(team_01, team_02) AS team_b, count(*) AS matches,
  sum(CASE WHEN winner = least(team_01, team_02) THEN 1 ELSE 0 END) AS team_a_wins,
  sum(CASE WHEN winner = greatest(team_01, team_02) THEN 1 ELSE 0 END) AS team_b_wins,
  sum(CASE WHEN winner IS NULL OR winner NOT IN (team_01, team_02) THEN 1 ELSE 0 END) AS no_winner
FROM mr WHERE team_01 IS NOT NULL AND team_02 IS NOT NULL AND team_01 <> team_02
GROUP BY 1, 2
"""

TOSS_IMPACT_SQL = """
SELECT info.match_type AS match_type, info.toss.decision AS toss_decision, count(*) AS matches,
  sum(CASE WHEN info.outcome.winner IS NOT NULL THEN 1 ELSE 0 END) AS decided,
  sum(CASE WHEN info.outcome.winner IS NOT NULL AND info.toss.winner = info.outcome.winner THEN 1 ELSE 0 END)
    AS toss_winner_won,
  CASE WHEN sum(CASE WHEN info.outcome.winner IS NOT NULL THEN 1 ELSE 0 END) > 0 THEN
    sum(CASE WHEN info.outcome.winner IS NOT NULL AND info.toss.winner = info.outcome.winner THEN 1 ELSE 0 END)::DOUBLE
    / sum(CASE WHEN info.outcome.winner IS NOT NULL THEN 1 ELSE 0 END) END AS share
FROM match_docs GROUP BY 1, 2
"""

MATCH_RESULTS_SQL = f"""
WITH {_LOOKUPS}, {_RESULTS}, {_DELIVERIES},
tr AS (SELECT match_id, batting_team, sum(coalesce(total_runs, 0)) AS r FROM dl GROUP BY match_id, batting_team)
SELECT mr.match_id, mr.start_date, mr.team_01, mr.team_02, mr.winner,
  CASE WHEN m.info.outcome.winner IS NOT NULL THEN 'win' ELSE m.info.outcome.result END AS result,
  map_keys(m.info.outcome.by)[1] AS win_by, map_values(m.info.outcome.by)[-1] AS win_margin,
  CASE WHEN m.info.teams[1] IS NOT NULL THEN coalesce(a.r, 0) END AS team_01_runs,
  CASE WHEN m.info.teams[2] IS NOT NULL THEN coalesce(b.r, 0) END AS team_02_runs
FROM mr JOIN match_docs m ON m.match_id = mr.match_id
  LEFT JOIN tr a ON a.match_id = mr.match_id AND a.batting_team = m.info.teams[1]
  LEFT JOIN tr b ON b.match_id = mr.match_id AND b.batting_team = m.info.teams[2]
"""

DELIVERY_PEOPLE_SQL = f"""
WITH {_DELIVERIES}
SELECT match_id, inning_num, innings_row_id, batter_name AS batter, batter_id, bowler_name AS bowler, bowler_id,
  non_striker_name AS non_striker, non_striker_id, player_out_name AS player_out, player_out_id,
  fielder_name AS fielder, fielder_id
FROM dp
"""

BATTING_ORDER_SQL = f"""
WITH {_DELIVERIES},
ends AS (
  SELECT innings_id, innings_row_id, batter_id AS player_id, 1 AS prio FROM dp
  UNION ALL SELECT innings_id, innings_row_id, non_striker_id, 2 FROM dp
), firsts AS (
  SELECT innings_id, player_id, min(innings_row_id * 2 + prio) AS first_seen FROM ends GROUP BY innings_id, player_id
), ranked AS (
  SELECT innings_id, player_id, row_number() OVER (PARTITION BY innings_id ORDER BY first_seen) AS batting_order
  FROM firsts
)
SELECT DISTINCT r.innings_id, r.player_id AS batter_id, r.batting_order
FROM ranked r JOIN dp ON dp.innings_id = r.innings_id AND dp.batter_id = r.player_id
"""

DELIVERY_NUMBERING_SQL = f"""
WITH {_DELIVERIES}
SELECT match_id, innings_id, innings_row_id, over, ball,
  row_number() OVER (PARTITION BY match_id ORDER BY innings_id, over, ball, innings_row_id) AS match_row_id,
  row_number() OVER (ORDER BY TRY_CAST(info.dates[1] AS DATE) NULLS LAST, TRY_CAST(info.dates[-1] AS DATE) NULLS LAST,
                     innings_id, over, ball, innings_row_id) AS row_id
FROM dl
"""

BATTER_VS_BOWLER_SQL = f"""
WITH {_DELIVERIES}
SELECT batter_id, bowler_id,
  sum(CASE WHEN coalesce(wides, 0) = 0 THEN 1 ELSE 0 END) AS balls,
  sum(coalesce(batter_runs, 0)) AS runs,
  sum(len(list_filter(coalesce(wickets, []), lambda x: x.kind IN ('bowled', 'caught', 'caught and bowled', 'lbw',
      'stumped', 'hit wicket') AND people[x.player_out] = batter_id))) AS dismissals
FROM dp WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL GROUP BY batter_id, bowler_id
"""

BATTER_MILESTONES_SQL = f"""
WITH {_DELIVERIES}
SELECT match_id, inning_num, batter_id, sum(coalesce(batter_runs, 0)) AS runs,
  sum(CASE WHEN coalesce(wides, 0) = 0 THEN 1 ELSE 0 END) AS balls,
  CASE WHEN sum(coalesce(batter_runs, 0)) >= 100 THEN '100' ELSE '50' END AS milestone
FROM dp WHERE batter_id IS NOT NULL GROUP BY match_id, inning_num, batter_id
HAVING sum(coalesce(batter_runs, 0)) >= 50
"""

BOWLER_FIGURES_SQL = f"""
WITH {_DELIVERIES},
b AS (
  SELECT bowler_id, min(bowler_name) AS name, count(DISTINCT match_id) AS matches,
    sum(CASE WHEN coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0 THEN 1 ELSE 0 END) AS balls,
    sum(coalesce(batter_runs, 0) + coalesce(wides, 0) + coalesce(noballs, 0)) AS runs_conceded,
    sum(len(list_filter(coalesce(wickets, []), lambda x: x.kind IN ('bowled', 'caught', 'caught and bowled', 'lbw',
        'stumped', 'hit wicket')))) AS wickets,
    sum(CASE WHEN coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0 AND coalesce(total_runs, 0) = 0
        THEN 1 ELSE 0 END) AS dot_balls
  FROM dp WHERE bowler_id IS NOT NULL GROUP BY bowler_id)
SELECT *, CASE WHEN balls > 0 THEN 6.0 * runs_conceded / balls END AS economy FROM b
"""

BATTER_CAREER_SQL = f"""
WITH {_DELIVERIES},
bi AS (
  SELECT batter_id, match_id, inning_num, min(batter_name) AS name, sum(coalesce(batter_runs, 0)) AS runs,
    sum(CASE WHEN coalesce(wides, 0) = 0 THEN 1 ELSE 0 END) AS balls,
    sum(CASE WHEN batter_runs = 4 THEN 1 ELSE 0 END) AS fours,
    sum(CASE WHEN batter_runs >= 6 THEN 1 ELSE 0 END) AS sixes
  FROM dp WHERE batter_id IS NOT NULL GROUP BY 1, 2, 3
), c AS (
  SELECT batter_id, min(name) AS name, count(DISTINCT match_id) AS matches, count(*) AS innings, sum(runs) AS runs,
    sum(balls) AS balls, sum(fours) AS fours, sum(sixes) AS sixes, max(runs) AS highest
  FROM bi GROUP BY batter_id
), o AS (
  SELECT people[w.player_out] AS batter_id, count(*) AS outs FROM we
  WHERE w.kind IS NOT NULL AND NOT contains(lower(w.kind), 'retired') AND people[w.player_out] IS NOT NULL
  GROUP BY 1
)
SELECT c.batter_id, name, matches, innings, runs, balls, coalesce(outs, 0) AS outs,
  CASE WHEN coalesce(outs, 0) > 0 THEN runs::DOUBLE / outs END AS average,
  CASE WHEN balls > 0 THEN 100.0 * runs / balls END AS strike_rate, fours, sixes, highest
FROM c LEFT JOIN o USING (batter_id)
"""

FALL_OF_WICKETS_SQL = f"""
WITH {_DELIVERIES},
s AS (SELECT match_id, inning_num, innings_row_id,
        sum(coalesce(total_runs, 0)) OVER (PARTITION BY match_id, inning_num ORDER BY innings_row_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score
      FROM dl)
SELECT we.match_id, we.inning_num,
  row_number() OVER (PARTITION BY we.match_id, we.inning_num ORDER BY we.innings_row_id, wpos) AS wicket_no,
  w.player_out AS player_out, w.kind AS kind, s.score, we.over, we.ball
FROM we JOIN s USING (match_id, inning_num, innings_row_id)
WHERE w.kind IS NOT NULL AND NOT contains(lower(w.kind), 'retired')
"""

PARTNERSHIPS_SQL = f"""
WITH {_DELIVERIES},
p AS (
  SELECT match_id, inning_num, innings_row_id, total_runs, wides, noballs, wickets,
    CASE WHEN batter IS NULL THEN non_striker WHEN non_striker IS NULL THEN batter
         ELSE least(batter, non_striker) END AS b1,
    CASE WHEN batter IS NULL OR non_striker IS NULL THEN NULL ELSE greatest(batter, non_striker) END AS b2
  FROM dl
), q AS (
  SELECT *, CASE WHEN lag(b1) OVER w IS NOT DISTINCT FROM b1 AND lag(b2) OVER w IS NOT DISTINCT FROM b2
                  AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS new_pair
  FROM p WINDOW w AS (PARTITION BY match_id, inning_num ORDER BY innings_row_id)
), r AS (
  SELECT *, sum(new_pair) OVER (PARTITION BY match_id, inning_num ORDER BY innings_row_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS partnership_no
  FROM q
)
SELECT match_id, inning_num, CAST(partnership_no AS BIGINT) AS partnership_no, any_value(b1) AS batter_1,
  any_value(b2) AS batter_2, sum(coalesce(total_runs, 0)) AS runs,
  sum(CASE WHEN coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0 THEN 1 ELSE 0 END) AS balls,
  arg_max(len(list_filter(coalesce(wickets, []), lambda x: x.kind IS NOT NULL
      AND NOT contains(lower(x.kind), 'retired'))) > 0, innings_row_id) AS ended_by_wicket
FROM r GROUP BY match_id, inning_num, partnership_no
"""

OVER_PHASE_RATES_SQL = f"""
WITH {_DELIVERIES}
SELECT info.match_type AS match_type, over, count(DISTINCT (match_id, inning_num)) AS overs_bowled,
  sum(coalesce(total_runs, 0)) AS runs,
  sum(len(list_filter(coalesce(wickets, []), lambda x: x.kind IS NOT NULL AND NOT contains(lower(x.kind), 'retired')))) AS wickets,
  sum(coalesce(total_runs, 0))::DOUBLE / count(DISTINCT (match_id, inning_num)) AS avg_runs
FROM dl GROUP BY 1, 2
"""

PLAYER_OF_MATCH_COUNTS_SQL = """
WITH p AS (
  SELECT CASE WHEN ltrim(info.player_of_match) LIKE '[%' THEN json_extract_string(info.player_of_match, '$[0]')
              ELSE info.player_of_match END AS name,
         info.registry.people AS people, TRY_CAST(info.dates[1] AS DATE) AS start_date
  FROM match_docs)
SELECT people[name] AS person_id, min(name) AS name, count(*) AS awards, min(start_date) AS first_award,
  max(start_date) AS last_award
FROM p WHERE map_contains(people, name) AND people[name] IS NOT NULL GROUP BY 1
"""

FIELDER_DISMISSALS_SQL = f"""
WITH {_DELIVERIES},
f AS (SELECT w.kind AS kind, people[w.fielders[fpos].name] AS fielder_id
      FROM (SELECT *, unnest(range(1, len(w.fielders) + 1)) AS fpos FROM we))
SELECT fielder_id, sum(CASE WHEN kind = 'caught' THEN 1 ELSE 0 END) AS catches,
  sum(CASE WHEN kind = 'run out' THEN 1 ELSE 0 END) AS run_outs,
  sum(CASE WHEN kind = 'stumped' THEN 1 ELSE 0 END) AS stumpings,
  sum(CASE WHEN kind IN ('caught', 'run out', 'stumped') THEN 0 ELSE 1 END) AS other, count(*) AS total
FROM f WHERE fielder_id IS NOT NULL GROUP BY fielder_id
"""

UMPIRE_APPEARANCES_SQL = """
WITH u AS (
  SELECT DISTINCT match_id, TRY_CAST(info.dates[1] AS DATE) AS start_date, unnest(info.officials.umpires) AS umpire
  FROM match_docs)
SELECT umpire, count(*) AS matches, min(start_date) AS first_date, max(start_date) AS last_date
FROM u WHERE umpire IS NOT NULL GROUP BY umpire
"""

DISMISSAL_KIND_SUMMARY_SQL = f"""
WITH {_DELIVERIES},
k AS (SELECT w.kind AS kind, count(*) AS entries FROM we GROUP BY 1)
SELECT kind, entries, entries::DOUBLE / sum(entries) OVER () AS share,
  coalesce(kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'), false) AS credited_to_bowler
FROM k
"""

EXTRAS_CONCEDED_SQL = f"""
WITH {_LOOKUPS}, {_DELIVERIES},
b AS (SELECT *, CASE WHEN batting_team = info.teams[1] THEN info.teams[2] ELSE info.teams[1] END AS bt FROM dl)
SELECT coalesce(tm.team_name_map, bt) AS bowling_team, count(DISTINCT (match_id, inning_num)) AS innings,
  sum(coalesce(wides, 0)) AS wides, sum(coalesce(noballs, 0)) AS noballs, sum(coalesce(byes, 0)) AS byes,
  sum(coalesce(legbyes, 0)) AS legbyes, sum(coalesce(penalty, 0)) AS penalty, sum(coalesce(extras, 0)) AS total
FROM b LEFT JOIN tm ON tm.team_name = bt GROUP BY 1
"""

SCORE_CONSISTENCY_CHECK_SQL = f"""
WITH {_DELIVERIES}
SELECT match_id, inning_num, innings_row_id,
  CASE WHEN coalesce(total_runs, 0) <> coalesce(batter_runs, 0) + coalesce(extras, 0) THEN 'total'
       WHEN coalesce(extras, 0) <> coalesce(byes, 0) + coalesce(legbyes, 0) + coalesce(wides, 0)
            + coalesce(noballs, 0) + coalesce(penalty, 0) THEN 'extras' END AS "check"
FROM dl WHERE "check" IS NOT NULL
"""

LATE_ARRIVALS_SQL = """
SELECT match_id, TRY_CAST(info.dates[-1] AS DATE) AS end_date, landed_at,
  CAST(CAST(landed_at AS DATE) - TRY_CAST(info.dates[-1] AS DATE) AS INTEGER) AS days_late
FROM match_docs
WHERE TRY_CAST(info.dates[-1] AS DATE) IS NOT NULL AND CAST(landed_at AS DATE) - TRY_CAST(info.dates[-1] AS DATE) > 30
"""

LOOKUP_CHECK_SQL = """
SELECT 'team' AS lookup, team_name AS key, count(*) AS rows, count(DISTINCT (league, team_name, team_name_map)) AS variants
FROM team_map GROUP BY team_name HAVING count(*) > 1
UNION ALL
SELECT 'venue', venue, count(*), count(DISTINCT (venue, ground, city, country, capacity))
FROM venue_map GROUP BY venue HAVING count(*) > 1
"""

MATCH_ENRICHMENT_SQL = f"""
WITH {_LOOKUPS}
SELECT m.match_id, coalesce(a.team_name_map, info.teams[1]) AS team_01, coalesce(b.team_name_map, info.teams[2]) AS team_02,
  coalesce(c.team_name_map, info.outcome.winner) AS winner, coalesce(d.team_name_map, info.toss.winner) AS toss_winner,
  a.league, info.venue AS venue, vm.ground,
  CASE WHEN vm.city IS NULL OR lower(vm.city) = 'unknown' THEN info.city ELSE vm.city END AS city,
  vm.country, info.event.name AS event,
  CASE WHEN contains(lower(info.event.name), 'world cup') THEN 'ICC World Cup'
       WHEN lower(info.event.name) = 'indian premier league' THEN 'IPL' ELSE info.event.name END AS event_alias,
  CASE WHEN contains(lower(info.event.name), 'icc') THEN 1 ELSE 0 END AS is_icc_event,
  CASE WHEN contains(lower(info.event.name), 'quali') THEN 1 ELSE 0 END AS is_qualifier
FROM match_docs m LEFT JOIN tm a ON a.team_name = info.teams[1] LEFT JOIN tm b ON b.team_name = info.teams[2]
  LEFT JOIN tm c ON c.team_name = info.outcome.winner LEFT JOIN tm d ON d.team_name = info.toss.winner
  LEFT JOIN vm ON vm.venue = info.venue
"""

TOP_INNINGS_TOTALS_SQL = f"""
WITH c AS ({INNINGS_SCORECARD_SQL})
SELECT CAST(row_number() OVER (ORDER BY runs DESC, match_id, inning_num) AS INTEGER) AS rank, match_id, inning_num,
  batting_team, runs
FROM c ORDER BY runs DESC, match_id, inning_num LIMIT 10
"""

TOP_SCORERS_PER_SEASON_SQL = f"""
WITH {_DELIVERIES},
s AS (SELECT TRY_CAST(split_part(info.season, '/', 1) AS BIGINT) AS season, batter_id,
        sum(coalesce(batter_runs, 0)) AS runs
      FROM dp WHERE batter_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY runs DESC, batter_id) AS rank FROM s
      WHERE season IS NOT NULL)
SELECT season, CAST(rank AS INTEGER) AS rank, batter_id, runs FROM r WHERE rank <= 5
"""

ROLLING_BATTER_FORM_SQL = f"""
WITH {_DELIVERIES},
i AS (SELECT batter_id, match_id, inning_num, TRY_CAST(any_value(info.dates[1]) AS DATE) AS start_date,
        sum(coalesce(batter_runs, 0)) AS runs
      FROM dp WHERE batter_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT batter_id, match_id, inning_num,
  row_number() OVER w AS innings_no, runs,
  sum(runs) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_runs
FROM i WINDOW w AS (PARTITION BY batter_id ORDER BY start_date NULLS LAST, match_id, inning_num)
"""

UNREGISTERED_PEOPLE_SQL = f"""
WITH {_DELIVERIES},
names AS (
  SELECT match_id, 'batter' AS role, batter AS name, people FROM dl
  UNION ALL SELECT match_id, 'bowler', bowler, people FROM dl
  UNION ALL SELECT match_id, 'non_striker', non_striker, people FROM dl
  UNION ALL SELECT match_id, 'player_out', w.player_out, people FROM we
  UNION ALL SELECT match_id, 'fielder', w.fielders[fpos].name, people
            FROM (SELECT *, unnest(range(1, len(w.fielders) + 1)) AS fpos FROM we)
)
SELECT match_id, role, name, count(*) AS occurrences FROM names
WHERE name IS NOT NULL AND NOT coalesce(map_contains(people, name), false)
GROUP BY 1, 2, 3
"""

PLAYER_IDENTITY_CONFLICTS_SQL = """
WITH r AS (SELECT match_id, unnest(map_keys(info.registry.people)) AS person_name,
                  unnest(map_values(info.registry.people)) AS person_id FROM match_docs)
SELECT person_id, count(DISTINCT person_name) AS spellings, list_sort(list_distinct(list(person_name))) AS names,
  count(DISTINCT match_id) AS matches
FROM r GROUP BY person_id HAVING count(DISTINCT person_name) >= 2
"""

BATTING_POSITION_RUNS_SQL = f"""
WITH {_DELIVERIES},
ends AS (
  SELECT innings_id, innings_row_id, batter_id AS player_id, 1 AS prio FROM dp
  UNION ALL SELECT innings_id, innings_row_id, non_striker_id, 2 FROM dp
), firsts AS (
  SELECT innings_id, player_id, min(innings_row_id * 2 + prio) AS first_seen FROM ends GROUP BY innings_id, player_id
), ranked AS (
  SELECT innings_id, player_id, row_number() OVER (PARTITION BY innings_id ORDER BY first_seen) AS batting_order
  FROM firsts
)
SELECT r.batting_order, count(DISTINCT dp.innings_id) AS innings,
  sum(CASE WHEN coalesce(wides, 0) = 0 THEN 1 ELSE 0 END) AS balls, sum(coalesce(batter_runs, 0)) AS runs,
  sum(CASE WHEN batter_runs = 4 THEN 1 ELSE 0 END) AS fours, sum(CASE WHEN batter_runs >= 6 THEN 1 ELSE 0 END) AS sixes
FROM dp JOIN ranked r ON r.innings_id = dp.innings_id AND r.player_id = dp.batter_id
GROUP BY r.batting_order
"""

VENUE_SUMMARY_SQL = f"""
WITH {_LOOKUPS}, {_DELIVERIES},
f AS (SELECT match_id, sum(coalesce(total_runs, 0)) AS r1 FROM dl WHERE inning_num = 1 GROUP BY match_id)
SELECT coalesce(vm.ground, m.info.venue) AS venue, count(*) AS matches,
  sum(CASE WHEN m.info.outcome.winner IS NOT NULL THEN 1 ELSE 0 END) AS decided,
  sum(CASE WHEN m.info.outcome.winner IS NOT NULL AND m.info.outcome.winner = m.innings[1].team THEN 1 ELSE 0 END)
    AS bat_first_wins,
  avg(f.r1) AS first_innings_avg
FROM match_docs m LEFT JOIN vm ON vm.venue = m.info.venue LEFT JOIN f ON f.match_id = m.match_id
GROUP BY 1
"""

UNMAPPED_LOOKUPS_SQL = """
WITH t AS (
  SELECT DISTINCT match_id, name FROM (
    SELECT match_id, unnest(info.teams) AS name FROM match_docs
    UNION ALL SELECT match_id, info.toss.winner FROM match_docs
    UNION ALL SELECT match_id, info.outcome.winner FROM match_docs
    UNION ALL SELECT match_id, unnest(innings).team FROM match_docs)
  WHERE name IS NOT NULL)
SELECT 'team' AS lookup, name, count(DISTINCT match_id) AS matches FROM t
WHERE name NOT IN (SELECT team_name FROM team_map) GROUP BY name
UNION ALL
SELECT 'venue', info.venue, count(DISTINCT match_id) FROM match_docs
WHERE info.venue IS NOT NULL AND info.venue NOT IN (SELECT venue FROM venue_map) GROUP BY info.venue
"""

LEAGUE_MISMATCH_AUDIT_SQL = f"""
WITH {_LOOKUPS}
SELECT info.teams[1] AS team_01, info.teams[2] AS team_02, a.league AS team_01_league, b.league AS team_02_league,
  count(*) AS matches
FROM match_docs JOIN tm a ON a.team_name = info.teams[1] JOIN tm b ON b.team_name = info.teams[2]
WHERE a.league <> b.league GROUP BY 1, 2, 3, 4
"""

ARCHIVE_SCAN_SQL = """
SELECT DISTINCT archive, member_name, body, landed_at FROM match_files WHERE member_name LIKE '%.json'
"""

BRONZE_REGISTRY_ROWS_SQL = """
SELECT match_id, unnest(map_keys(info.registry.people)) AS person_name,
  unnest(map_values(info.registry.people)) AS person_id
FROM match_docs
"""

WINNING_STREAKS_SQL = f"""
WITH {_LOOKUPS}, {_RESULTS},
t AS (SELECT team, match_id, start_date, CASE WHEN winner = team THEN 1 ELSE 0 END AS won
      FROM mt WHERE start_date IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS pos, sum(1 - won) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM t WINDOW w AS (PARTITION BY team ORDER BY start_date, match_id)),
s AS (SELECT team, grp, count(*) AS len, min(pos) AS first_pos, arg_min(match_id, pos) AS s_start,
             arg_max(match_id, pos) AS s_end
      FROM o WHERE won = 1 GROUP BY team, grp),
b AS (SELECT team, len, s_start, s_end, row_number() OVER (PARTITION BY team ORDER BY len DESC, first_pos) AS rn
      FROM s)
SELECT a.team, coalesce(b.len, 0) AS longest, b.s_start AS streak_start, b.s_end AS streak_end
FROM (SELECT DISTINCT team FROM t) a LEFT JOIN b ON b.team = a.team AND b.rn = 1
"""

# Top-level match members of the arrived archives, exact repeats once.
_MEMBERS = r"""
m AS (
  SELECT DISTINCT archive, member_name, body, landed_at FROM match_files
  WHERE member_name LIKE '%.json' AND member_name NOT LIKE '%/%'
)"""

MALFORMED_QUARANTINE_SQL = rf"""
WITH {_MEMBERS}, p AS (
  SELECT *, regexp_replace(member_name, '\.json$', '') AS match_id,
    CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
         WHEN coalesce(json_type(body, '$.info'), 'NULL') <> 'OBJECT' THEN 'missing_info'
         WHEN coalesce(json_type(body, '$.innings'), 'NULL') <> 'ARRAY' THEN 'missing_innings'
         WHEN coalesce(json_type(body, '$.info.registry.people'), 'NULL') <> 'OBJECT' THEN 'missing_registry'
    END AS reason
  FROM m
)
SELECT archive, member_name, match_id, reason, landed_at FROM p WHERE reason IS NOT NULL
"""

INCREMENTAL_LANDING_SQL = rf"""
WITH {_MEMBERS}, p AS (
  SELECT *, regexp_replace(member_name, '\.json$', '') AS match_id,
    coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.info') = 'OBJECT' AND json_type(body, '$.innings') = 'ARRAY'
      AND json_type(body, '$.info.registry.people') = 'OBJECT' AS ok
  FROM m
), c AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY landed_at, archive, member_name) AS rn FROM p
  WHERE ok AND match_id NOT IN (SELECT match_id FROM match_docs)
)
SELECT match_id, archive, member_name, landed_at,
  TRY_CAST(json_extract(body, '$.meta.revision') AS BIGINT) AS revision,
  CAST(json_array_length(body, '$.innings') AS BIGINT) AS innings,
  CAST(coalesce((SELECT sum(coalesce(json_array_length(x), 0))
                 FROM unnest(json_extract(body, '$.innings[*].overs[*].deliveries')) AS t(x)), 0) AS BIGINT)
    AS deliveries
FROM c WHERE rn = 1
"""


def _person_dimension_sql(role: str) -> str:
    return f"""
WITH {_DELIVERIES},
m AS (SELECT {role}_id, CASE WHEN {role}_id IS NOT NULL THEN min({role}_name) END AS {role} FROM dp GROUP BY {role}_id)
SELECT row_number() OVER (ORDER BY {role}_id NULLS LAST) AS {role}_sk, {role}, {role}_id FROM m
"""


# One row per id with its smallest spelling, numbered by id (NULL last).
DIM_BATTER_SQL = _person_dimension_sql("batter")
DIM_BOWLER_SQL = _person_dimension_sql("bowler")
DIM_NON_STRIKER_SQL = _person_dimension_sql("non_striker")
DIM_PLAYER_OUT_SQL = _person_dimension_sql("player_out")
DIM_FIELDER_SQL = _person_dimension_sql("fielder")

DIM_BATTING_TEAM_SQL = f"""
WITH {_LOOKUPS}, {_DELIVERIES},
t AS (SELECT DISTINCT coalesce(tm.team_name_map, dl.batting_team) AS batting_team
      FROM dl LEFT JOIN tm ON tm.team_name = dl.batting_team)
SELECT row_number() OVER (ORDER BY batting_team NULLS LAST) AS batting_team_sk, batting_team FROM t
"""

DIM_BOWLING_TEAM_SQL = f"""
WITH {_LOOKUPS}, {_DELIVERIES},
b AS (SELECT CASE WHEN batting_team = info.teams[1] THEN info.teams[2] ELSE info.teams[1] END AS bt FROM dl),
t AS (SELECT DISTINCT coalesce(tm.team_name_map, bt) AS bowling_team FROM b LEFT JOIN tm ON tm.team_name = bt)
SELECT row_number() OVER (ORDER BY bowling_team NULLS LAST) AS bowling_team_sk, bowling_team FROM t
"""

DIM_INNINGS_SQL = f"""
WITH {_DELIVERIES}
SELECT DISTINCT inning_num AS inning_sk,
  CAST(inning_num AS VARCHAR) || CASE WHEN inning_num % 100 BETWEEN 11 AND 13 THEN 'th'
    WHEN inning_num % 10 = 1 THEN 'st' WHEN inning_num % 10 = 2 THEN 'nd' WHEN inning_num % 10 = 3 THEN 'rd'
    ELSE 'th' END || ' Inning' AS inning
FROM dl
"""

DIM_WICKET_TYPE_SQL = f"""
WITH {_DELIVERIES},
k AS (SELECT DISTINCT kind FROM dl WHERE kind IS NOT NULL)
SELECT row_number() OVER (ORDER BY kind) AS wicket_type_sk, kind AS wicket_type FROM k
UNION ALL SELECT -1, 'not out'
"""

DIM_BATTING_ORDER_SQL = f"""
WITH {_DELIVERIES},
ends AS (
  SELECT innings_id, innings_row_id, batter_id AS player_id, 1 AS prio FROM dp
  UNION ALL SELECT innings_id, innings_row_id, non_striker_id, 2 FROM dp
), firsts AS (
  SELECT innings_id, player_id, min(innings_row_id * 2 + prio) AS first_seen FROM ends GROUP BY innings_id, player_id
), ranked AS (
  SELECT innings_id, player_id, row_number() OVER (PARTITION BY innings_id ORDER BY first_seen) AS batting_order
  FROM firsts
), t AS (
  SELECT DISTINCT dp.innings_id, dp.batter_id, CASE WHEN dp.batter_id IS NOT NULL THEN r.batting_order END AS batting_order
  FROM dp LEFT JOIN ranked r ON r.innings_id = dp.innings_id AND r.player_id = dp.batter_id
)
SELECT row_number() OVER (ORDER BY innings_id, batter_id NULLS LAST) AS batting_order_sk, innings_id, batter_id,
  batting_order
FROM t
"""

DIM_DATE_SQL = f"""
WITH {_DELIVERIES},
b AS (SELECT date_trunc('year', min(TRY_CAST(info.dates[1] AS DATE))) AS lo,
             date_trunc('year', max(TRY_CAST(info.dates[1] AS DATE))) + INTERVAL 1 YEAR AS hi FROM dl),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  strftime(date, '%b') AS month_name
FROM d
"""

# Legacy numbering: every delivery takes one number per wicket x fielder row of
# its fan-out, and keeps the first of them (balls and row ids have gaps).
LEGACY_DELIVERY_NUMBERING_SQL = f"""
WITH {_DELIVERIES},
w AS (
  SELECT *, greatest(1, coalesce(list_sum(list_transform(coalesce(wickets, []),
            lambda x: greatest(1, coalesce(len(x.fielders), 0)))), 0)) AS width
  FROM dl
), n AS (
  SELECT *,
    sum(width) OVER (PARTITION BY match_id, inning_num, over ORDER BY innings_row_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - width + 1 AS legacy_ball,
    sum(width) OVER (PARTITION BY match_id ORDER BY innings_id, over, ball, innings_row_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - width + 1 AS match_row_id,
    sum(width) OVER (ORDER BY TRY_CAST(info.dates[1] AS DATE) NULLS LAST, TRY_CAST(info.dates[-1] AS DATE) NULLS LAST,
                     innings_id, over, ball, innings_row_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - width + 1 AS row_id
  FROM w
)
SELECT match_id, innings_id, innings_row_id, over, legacy_ball AS ball, match_row_id, row_id FROM n
"""

# Sums over the matches of strictly earlier days, by joining every match of a player with all the others.
PLAYER_MATCH_FEATURES_SQL = f"""
WITH {_DELIVERIES},
f AS (
  SELECT match_id, batter_id AS person_id, 1 AS played, coalesce(batter_runs, 0) AS runs,
    CASE WHEN coalesce(wides, 0) = 0 THEN 1 ELSE 0 END AS balls_faced, 0 AS outs, 0 AS balls_bowled, 0 AS runs_conceded, 0 AS wickets
  FROM dp
  UNION ALL
  SELECT match_id, bowler_id, 1, 0, 0, 0, CASE WHEN coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0 THEN 1 ELSE 0 END,
    coalesce(batter_runs, 0) + coalesce(wides, 0) + coalesce(noballs, 0),
    len(list_filter(coalesce(wickets, []), lambda x: x.kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')))
  FROM dp
  UNION ALL
  SELECT match_id, people[w.player_out], 0, 0, 0, 1, 0, 0, 0 FROM we WHERE w.kind IS NOT NULL AND NOT contains(lower(w.kind), 'retired')
), pm AS (
  SELECT match_id, person_id, TRY_CAST(info.dates[1] AS DATE) AS day, max(played) AS played, sum(runs) AS runs, sum(balls_faced) AS balls_faced,
    sum(outs) AS outs, sum(balls_bowled) AS balls_bowled, sum(runs_conceded) AS runs_conceded, sum(wickets) AS wickets
  FROM f JOIN match_docs USING (match_id) WHERE person_id IS NOT NULL AND TRY_CAST(info.dates[1] AS DATE) IS NOT NULL GROUP BY ALL
)
SELECT a.match_id, a.person_id, coalesce(sum(b.played), 0) AS matches, a.day - max(CASE WHEN b.played = 1 THEN b.day END) AS days_since,
  {", ".join(f"coalesce(sum(b.{c}), 0) AS {c}" for c in ("runs", "balls_faced", "outs", "balls_bowled", "runs_conceded", "wickets"))}
FROM pm a LEFT JOIN pm b ON b.person_id = a.person_id AND b.day < a.day
WHERE a.played = 1 GROUP BY a.match_id, a.person_id, a.day
"""

DOCUMENT_VALIDATION_SQL = f"""
WITH {_DELIVERIES},
t AS (
  SELECT match_id, landed_at, innings, info.toss.winner AS toss, info.outcome.winner AS winner, info.outcome.result AS result,
    TRY_CAST(info.dates[1] AS DATE) AS d1, TRY_CAST(info.dates[-1] AS DATE) AS d2, coalesce(info.teams, []) AS teams
  FROM match_docs
)
SELECT match_id, 'dates' AS "check", 1 AS failures FROM t WHERE d1 IS NULL OR d2 IS NULL OR d2 < d1
UNION ALL SELECT match_id, 'teams', 1 FROM t WHERE NOT coalesce(len(teams) = 2 AND teams[1] <> teams[2], false)
UNION ALL SELECT match_id, 'toss_winner', 1 FROM t WHERE toss IS NOT NULL AND NOT coalesce(list_contains(teams, toss), false)
UNION ALL SELECT match_id, 'winner', 1 FROM t WHERE winner IS NOT NULL AND NOT coalesce(list_contains(teams, winner), false)
UNION ALL SELECT match_id, 'outcome', 1 FROM t WHERE winner IS NULL AND result IS NULL
UNION ALL SELECT match_id, 'landed_early', 1 FROM t WHERE CAST(landed_at AS DATE) < d2
UNION ALL SELECT match_id, 'innings_team', count(*) FROM (SELECT match_id, teams, unnest(innings) AS i FROM t)
  WHERE i.team IS NOT NULL AND NOT coalesce(list_contains(teams, i.team), false) GROUP BY match_id
UNION ALL SELECT match_id, 'same_batters', count(*) FROM dl WHERE batter = non_striker GROUP BY match_id
"""

DOCUMENT_SCAN_SQL = rf"""
WITH {_MEMBERS}, v AS (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc FROM m),
j AS (SELECT *, json_type(doc) = 'OBJECT' AS parsed FROM v)
SELECT archive, member_name, regexp_replace(member_name, '\.json$', '') AS match_id, parsed,
  TRY_CAST(doc->>'$.meta.revision' AS BIGINT) AS revision, doc->>'$.info.season' AS season, doc->>'$.info.venue' AS venue,
  CASE WHEN json_type(doc, '$.innings') = 'ARRAY' THEN json_array_length(doc, '$.innings') END AS innings,
  CASE WHEN json_type(doc, '$.innings') = 'ARRAY' THEN
    coalesce(list_sum(list_transform(json_extract(doc, '$.innings[*].overs[*].deliveries'), lambda x: json_array_length(x))), 0) END AS deliveries,
  landed_at
FROM j
"""

CSV_LOOKUPS_SQL = """
SELECT 'team' AS lookup, nullif(team_name, '') AS name, nullif(league, '') AS league, nullif(team_name_map, '') AS team_name_map,
  NULL AS ground, NULL AS city, NULL AS country FROM team_map
UNION ALL
SELECT 'venue', nullif(venue, ''), NULL, NULL, nullif(ground, ''), nullif(city, ''), nullif(country, '') FROM venue_map
"""

PARQUET_VIEWS_SQL = f"""
WITH {_DELIVERIES},
w AS (SELECT match_id, unnest(CASE WHEN len(wickets) > 0 THEN wickets ELSE [NULL] END) AS w FROM dl)
SELECT 'v_info' AS view, count(*) AS rows, count(DISTINCT match_id) AS matches FROM match_docs
UNION ALL SELECT 'v_innings', coalesce(sum(greatest(coalesce(len(w.fielders), 0), 1)), 0), count(DISTINCT match_id) FROM w
UNION ALL SELECT 'v_registry', coalesce(sum(cardinality(info.registry.people)), 0),
  count(DISTINCT CASE WHEN cardinality(info.registry.people) > 0 THEN match_id END) FROM match_docs
"""

FLAT_RESULTS_SQL = """
SELECT match_id, info.toss.winner AS winner, info.toss.decision AS decision, info.outcome.winner AS winner_1,
  info.outcome.result AS result, info.event.name AS event_1, info.event.match_number AS match_number
FROM match_docs
"""
