"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each constant is a query over the game's tables, registered as views under
their own names.  Tests run a constant next to the Spark job of the same name
and compare the two results row for row.  The SQL favours the most literal
reading of each rule (string scans, per-pair tests, global windows) over
speed, so that it checks the Spark jobs rather than mirrors them.
"""

from __future__ import annotations

_UP = "translate({x}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
_LOW = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _up(x: str) -> str:
    return _UP.format(x=x)


def _low(x: str) -> str:
    return _LOW.format(x=x)


def _json_str(field: str) -> str:
    return (
        f"CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
        f"AND json_type(body, '$.{field}') = 'VARCHAR' THEN json_extract_string(body, '$.{field}') END"
    )


# Commands: one row per (player_id, seq) with kind, arg and reject.
_COMMANDS = f"""
d AS (SELECT DISTINCT player_id, seq, ts, path, body FROM requests),
p AS (SELECT *, {_json_str('letter')} AS letter, {_json_str('level')} AS lvl FROM d),
k AS (
  SELECT *, CASE WHEN path = '/restart' THEN 'start' WHEN path = '/undo' THEN 'undo'
                 WHEN path = '/level' THEN 'level'
                 WHEN path = '/letter' AND {_low('letter')} = 'start' THEN 'start'
                 WHEN path = '/letter' THEN 'guess' ELSE 'unknown' END AS kind
  FROM p),
a AS (SELECT *, CASE WHEN kind = 'guess' THEN letter WHEN kind = 'level' THEN lvl END AS arg0 FROM k),
cmds AS (
  SELECT player_id, seq, ts, kind,
    CASE WHEN kind = 'guess' AND regexp_full_match(arg0, '[A-Za-z]') THEN upper(arg0) ELSE arg0 END AS arg,
    CASE WHEN kind = 'guess' AND NOT coalesce(regexp_full_match(arg0, '[A-Za-z]'), false) THEN 'not_letter'
         WHEN kind = 'level' AND NOT coalesce(arg0 IN ('easy', 'normal', 'nightmare'), false) THEN 'bad_level'
         WHEN kind = 'unknown' THEN 'unknown' END AS reject
  FROM a)"""

# Commands with round_no and the level in force after each.
_SCANNED = _COMMANDS + """,
scanned AS (
  SELECT *,
    sum(CASE WHEN kind = 'start' THEN 1 ELSE 0 END) OVER (PARTITION BY player_id ORDER BY seq) AS round_no,
    coalesce(last_value(CASE WHEN kind = 'level' AND reject IS NULL THEN arg END IGNORE NULLS)
      OVER (PARTITION BY player_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'normal') AS level
  FROM cmds)"""

# The lexicon numbered 0..N-1 in word_id order.
_POSITIONS = """
lexpos AS (SELECT word_id, row_number() OVER (ORDER BY word_id) - 1 AS pos FROM lexicon),
lexn AS (SELECT count(*) AS n FROM lexicon)"""


def _draw(player: str, rnd: str) -> str:
    return f"(('0x' || substr(md5('42:start:' || {player} || ':' || {rnd}), 1, 15))::BIGINT % (SELECT n FROM lexn))"


# Rounds rebuilt from the log: fold accepted guesses and undos as a string of letters.
_REBUILT = _SCANNED + "," + _POSITIONS + f""",
grouped AS (
  SELECT player_id, round_no, max(seq) AS last_seq, max(ts) AS last_ts, arg_max(level, seq) AS level,
    list(CASE WHEN kind = 'undo' THEN '-' ELSE arg END ORDER BY seq)
      FILTER (WHERE round_no > 0 AND ((kind = 'guess' AND reject IS NULL) OR kind = 'undo')) AS ops
  FROM scanned GROUP BY player_id, round_no),
folded AS (
  SELECT *, list_reduce(list_prepend('', coalesce(ops, [])),
    lambda acc, x: CASE WHEN x = '-' THEN (CASE WHEN acc = '' THEN '' ELSE left(acc, length(acc) - 1) END)
                     WHEN strpos(acc, x) > 0 THEN acc ELSE acc || x END) AS g
  FROM grouped),
rebuilt AS (
  SELECT f.player_id, f.round_no, f.level, lp.word_id,
    CASE WHEN g = '' THEN []::VARCHAR[] ELSE string_split(g, '') END AS guesses, f.last_seq, f.last_ts
  FROM folded f
  LEFT JOIN lexpos lp ON f.round_no > 0 AND lp.pos = {_draw('f.player_id', 'f.round_no')})"""


def _state_of(src: str) -> str:
    """CTEs t (with target) and st (full state) over a rounds-like relation ``src``."""
    return f"""
t AS (SELECT r.*, {_up('l.word')} AS target FROM {src} r LEFT JOIN lexicon l ON l.word_id = r.word_id),
m AS (
  SELECT *,
    CASE WHEN target IS NULL THEN '' ELSE array_to_string(list_transform(string_split(target, ''),
      lambda ch: CASE WHEN ch >= 'A' AND ch <= 'Z' AND list_contains(guesses, ch) THEN ch ELSE '_' END), '') END AS mask,
    CASE WHEN target IS NULL THEN []::VARCHAR[] ELSE list_filter(guesses, lambda g: strpos(target, g) = 0) END AS misses
  FROM t),
s1 AS (
  SELECT *, len(misses)::BIGINT AS miss_count,
    CASE WHEN len(misses) = 0 THEN '...' ELSE array_to_string(misses, ',') END AS miss_list,
    CASE WHEN len(misses) = 6 THEN 'gameover' WHEN target IS NOT NULL AND mask = target THEN 'win' ELSE 'guess' END AS status
  FROM m),
st AS (
  SELECT *,
    CASE WHEN len(guesses) = 0 THEN (CASE WHEN word_id IS NULL THEN 'not_started' ELSE 'awaiting_guess' END)
         WHEN status = 'gameover' THEN 'lost' WHEN status = 'win' THEN 'won' ELSE 'in_progress' END AS phase
  FROM s1)"""


_ROUNDS = "r0 AS (SELECT DISTINCT ON (player_id, round_no) * FROM rounds)"
_STORED_STATE = "WITH " + _ROUNDS + "," + _state_of("r0")

# Candidates (and pattern matches) of stored rounds, tested literally per pair.
_PAIRS = _STORED_STATE + f""",
w AS (SELECT word_id, word, {_up('word')} AS u FROM lexicon),
pairs AS (
  SELECT st.player_id, st.round_no, st.guesses, st.target, w.word_id, w.word, w.u,
    len(list_filter(st.misses, lambda x: strpos(w.u, x) > 0)) = 0 AS no_miss
  FROM st JOIN w ON length(w.u) = length(st.mask) AND w.u LIKE st.mask
  WHERE st.target IS NOT NULL),
cands AS (SELECT * FROM pairs WHERE no_miss),
abc AS (SELECT chr(65 + i::INT) AS letter FROM range(26) t(i)),
hints AS (
  SELECT c.player_id, c.round_no, abc.letter, count(*) AS n_words,
    string_agg(c.word, ', ' ORDER BY c.word_id) AS words
  FROM cands c JOIN abc ON strpos(c.u, abc.letter) > 0
  WHERE NOT list_contains(c.guesses, abc.letter)
  GROUP BY c.player_id, c.round_no, abc.letter),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY player_id, round_no ORDER BY n_words DESC, letter))::INT AS hint_rank
  FROM hints)"""


def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


INGEST_REQUESTS = "WITH " + _COMMANDS + " SELECT player_id, seq, ts, kind, arg, reject FROM cmds"

LEVEL_TIMELINE = "WITH " + _SCANNED + " SELECT player_id, seq, level FROM scanned"

ROUND_ASSIGNMENT = "WITH " + _SCANNED + " SELECT player_id, seq, round_no::BIGINT AS round_no FROM scanned"

CURRENT_LEVELS = "WITH " + _COMMANDS + """
SELECT player_id,
  coalesce(arg_max(arg, seq) FILTER (WHERE kind = 'level' AND reject IS NULL), 'normal') AS level,
  max(seq) FILTER (WHERE kind = 'level' AND reject IS NULL) AS level_seq
FROM cmds GROUP BY player_id"""

REBUILD_ROUNDS = "WITH " + _REBUILT + """
SELECT player_id, round_no::BIGINT AS round_no, level, word_id, guesses, last_seq FROM rebuilt"""

REBUILT_ROUND_STATE = "WITH " + _REBUILT + "," + _state_of("rebuilt") + """
SELECT player_id, round_no::BIGINT AS round_no, level, word_id, guesses, last_seq, target, mask, misses,
  miss_count, miss_list, status, phase, CASE WHEN phase = 'lost' THEN target END AS revealed
FROM st"""

ASSIGN_TARGETS = "WITH " + _POSITIONS + f""",
keys AS (SELECT DISTINCT player_id, round_no FROM rounds WHERE round_no > 0)
SELECT k.player_id, k.round_no, lp.word_id
FROM keys k LEFT JOIN lexpos lp ON lp.pos = {_draw('k.player_id', 'k.round_no')}"""

DERIVE_ROUND_STATE = _STORED_STATE + """
SELECT player_id, round_no, level, word_id, guesses, target, mask, misses, miss_count, miss_list, status, phase,
  CASE WHEN phase = 'lost' THEN target END AS revealed
FROM st"""

MISSED_LETTERS = _STORED_STATE + """
SELECT player_id, round_no, (i - 1)::INT AS guess_no, guesses[i] AS letter
FROM st, range(1, len(guesses) + 1) r(i)
WHERE target IS NOT NULL AND strpos(target, guesses[i]) = 0"""

UNGUESSED_LETTERS = "WITH " + _ROUNDS + """,
abc AS (SELECT chr(65 + i::INT) AS letter FROM range(26) t(i))
SELECT r0.player_id, r0.round_no, abc.letter FROM r0, abc
WHERE NOT list_contains(list_transform(r0.guesses, lambda g: upper(g)), abc.letter)"""

PATTERN_MATCH = _PAIRS + " SELECT player_id, round_no, word_id, word FROM pairs"

ROUND_CANDIDATES = _PAIRS + " SELECT player_id, round_no, word_id, word FROM cands"

CANDIDATE_COUNTS = _PAIRS + """,
cnt AS (SELECT player_id, round_no, count(*) AS n_pattern, count(*) FILTER (WHERE no_miss) AS n_candidates
        FROM pairs GROUP BY player_id, round_no)
SELECT st.player_id, st.round_no, coalesce(cnt.n_pattern, 0) AS n_pattern, coalesce(cnt.n_candidates, 0) AS n_candidates
FROM st LEFT JOIN cnt USING (player_id, round_no)"""

ROUND_HINTS = _PAIRS + " SELECT player_id, round_no, letter, n_words, hint_rank FROM ranked"

LETTER_HINTS = _PAIRS + " SELECT player_id, round_no, letter, n_words, hint_rank, words FROM ranked"

TOP_HINT_PER_ROUND = _PAIRS + """,
nc AS (SELECT player_id, round_no, count(*) AS n_candidates FROM cands GROUP BY player_id, round_no)
SELECT r.player_id, r.round_no, r.letter, r.n_words, nc.n_candidates
FROM ranked r JOIN nc USING (player_id, round_no) WHERE r.hint_rank = 1"""

TOP_HINT_ACCURACY = _PAIRS + """
SELECT st.level, count(*) AS n_rounds, count(*) FILTER (WHERE strpos(st.target, r.letter) > 0) AS n_in_word,
  count(*) FILTER (WHERE strpos(st.target, r.letter) > 0) / count(*) AS accuracy
FROM ranked r JOIN st USING (player_id, round_no) WHERE r.hint_rank = 1 GROUP BY st.level"""

EXCLUDED_WORD_COUNTS = _STORED_STATE + f"""
SELECT count(*) FROM st JOIN lexicon l
  ON len(list_filter(st.misses, lambda x: strpos({_up('l.word')}, x) > 0)) > 0"""

OUTCOME_BY_LEVEL = _STORED_STATE + " SELECT level, phase, count(*) AS n_rounds FROM st GROUP BY level, phase"

MISS_COUNT_HISTOGRAM = _STORED_STATE + """
SELECT level, miss_count, count(*) AS n_rounds FROM st GROUP BY level, miss_count"""

PLAYER_SCORECARD = _STORED_STATE + """
SELECT player_id, count(*) AS n_rounds, count(*) FILTER (WHERE phase = 'won') AS n_won,
  count(*) FILTER (WHERE phase = 'lost') AS n_lost, count(*) FILTER (WHERE phase = 'in_progress') AS n_in_progress,
  sum(miss_count)::BIGINT AS total_misses, count(*) FILTER (WHERE phase = 'won') / count(*) AS win_rate
FROM st WHERE round_no > 0 GROUP BY player_id"""

WORD_DIFFICULTY = _STORED_STATE + """
SELECT l.word_id, l.word, count(*) AS n_rounds, count(*) FILTER (WHERE phase = 'won') AS n_won,
  count(*) FILTER (WHERE phase = 'lost') AS n_lost,
  CASE WHEN count(*) FILTER (WHERE phase IN ('won', 'lost')) > 0
       THEN count(*) FILTER (WHERE phase = 'lost') / count(*) FILTER (WHERE phase IN ('won', 'lost')) END AS loss_rate
FROM st JOIN lexicon l ON l.word_id = st.word_id GROUP BY l.word_id, l.word"""

HARDEST_WORDS_TOP_K = "WITH wd AS (" + WORD_DIFFICULTY + """)
SELECT (row_number() OVER (ORDER BY n_lost DESC, word_id))::INT AS rank, word_id, word, n_rounds, n_lost
FROM wd WHERE n_lost >= 1 ORDER BY n_lost DESC, word_id LIMIT 20"""

LETTER_HIT_RATES = _STORED_STATE + """,
g AS (SELECT target, unnest(guesses) AS letter FROM st WHERE target IS NOT NULL)
SELECT letter, count(*) AS n_guessed, count(*) FILTER (WHERE strpos(target, letter) > 0) AS n_hit,
  count(*) FILTER (WHERE strpos(target, letter) = 0) AS n_miss,
  count(*) FILTER (WHERE strpos(target, letter) > 0) / count(*) AS hit_rate
FROM g GROUP BY letter"""

GUESS_ORDER_HIT_CURVE = _STORED_STATE + """,
g AS (SELECT target, (i - 1)::INT AS guess_no, guesses[i] AS letter FROM st, range(1, len(guesses) + 1) r(i)
      WHERE target IS NOT NULL)
SELECT guess_no, count(*) AS n_guesses, count(*) FILTER (WHERE strpos(target, letter) > 0) AS n_hits,
  count(*) FILTER (WHERE strpos(target, letter) > 0) / count(*) AS hit_rate
FROM g GROUP BY guess_no"""

FIRST_GUESS_FREQUENCY = "WITH " + _ROUNDS + """,
f AS (SELECT guesses[1] AS letter FROM r0 WHERE len(guesses) > 0),
c AS (SELECT letter, count(*) AS n_rounds FROM f GROUP BY letter)
SELECT letter, n_rounds, n_rounds / sum(n_rounds) OVER () AS share,
  (row_number() OVER (ORDER BY n_rounds DESC, letter))::INT AS rank
FROM c"""

AUDIT_ROUNDS = "WITH " + _ROUNDS + """,
i AS (
  SELECT player_id, round_no, 'dangling_word' AS issue FROM r0
    WHERE word_id IS NOT NULL AND word_id NOT IN (SELECT word_id FROM lexicon)
  UNION ALL SELECT player_id, round_no, 'missing_word' FROM r0 WHERE round_no > 0 AND word_id IS NULL
  UNION ALL SELECT player_id, round_no, 'round0_started' FROM r0
    WHERE round_no = 0 AND (word_id IS NOT NULL OR len(guesses) > 0)
  UNION ALL SELECT player_id, round_no, 'bad_letter' FROM r0
    WHERE len(list_filter(guesses, lambda g: NOT coalesce(regexp_full_match(g, '[A-Z]'), false))) > 0
  UNION ALL SELECT player_id, round_no, 'repeated_letter' FROM r0 WHERE len(list_distinct(guesses)) < len(guesses)
  UNION ALL SELECT player_id, round_no, 'bad_level' FROM r0
    WHERE NOT coalesce(level IN ('easy', 'normal', 'nightmare'), false))
SELECT * FROM i"""

ORPHAN_PROPOSALS = """
SELECT DISTINCT p.batch_id, p.player_id, p.round_no, p.letter, p.proposed_at FROM proposals p
WHERE NOT EXISTS (SELECT 1 FROM rounds r WHERE r.player_id = p.player_id AND r.round_no = p.round_no)"""

UNUSED_WORDS = """
SELECT word_id, word FROM lexicon l
WHERE NOT EXISTS (SELECT 1 FROM rounds r WHERE r.word_id = l.word_id)"""

WORD_LENGTHS = "SELECT length(word)::INT AS len, count(*) AS n_words FROM lexicon GROUP BY 1"

DUPLICATE_WORDS = f"""
SELECT {_low('word')} AS word_key, count(*) AS n_ids, list(word_id ORDER BY word_id) AS word_ids
FROM lexicon GROUP BY 1 HAVING count(*) >= 2"""

LEXICON_LETTER_COVERAGE = f"""
WITH abc AS (SELECT chr(65 + i::INT) AS letter FROM range(26) t(i)),
tot AS (SELECT length(word) AS len, count(*) AS n FROM lexicon GROUP BY 1),
c AS (SELECT length(l.word) AS len, abc.letter, count(*) AS n_words FROM lexicon l JOIN abc
      ON strpos({_up('l.word')}, abc.letter) > 0 GROUP BY 1, 2)
SELECT c.len::INT AS len, c.letter, c.n_words,
  (row_number() OVER (PARTITION BY c.len ORDER BY c.n_words DESC, c.letter))::INT AS rank, c.n_words / tot.n AS share
FROM c JOIN tot USING (len)"""

LETTER_POSITION_FAMILIES = """
SELECT length(word)::INT AS len,
  array_to_string(list_transform(string_split(word, ''), lambda ch: CASE WHEN ch IN ('e', 'E') THEN 'E' ELSE '_' END), '')
    AS pattern, count(*) AS n_words
FROM lexicon GROUP BY 1, 2"""

TEMPLATE_BAND_COVERAGE = """
WITH g AS (SELECT DISTINCT theme, i::INT AS miss_count FROM templates, range(0, 11) r(i))
SELECT g.theme, g.miss_count, count(t.line_no) AS n_lines, count(DISTINCT t.line_no) AS n_line_nos
FROM g LEFT JOIN templates t ON t.theme = g.theme AND g.miss_count BETWEEN t.lo AND t.hi
GROUP BY g.theme, g.miss_count"""


def _screen_lines(state_cte: str) -> str:
    return state_cte + """,
tl AS (SELECT * FROM templates WHERE theme = 'classic'),
lines AS (
  SELECT st.player_id, st.round_no, tl.line_no, tl.lo, tl.hi, tl.template,
    CASE WHEN strpos(tl.template, ':MSG:') > 0 THEN replace(tl.template, ':MSG:', st.phase)
         WHEN strpos(tl.template, ':TITLE:') > 0 THEN replace(tl.template, ':TITLE:', 'Word Game')
         WHEN strpos(tl.template, ':WORD:') > 0 THEN replace(tl.template, ':WORD:', st.mask)
         WHEN strpos(tl.template, ':GUESSES:') > 0 THEN replace(tl.template, ':GUESSES:', st.miss_list)
         ELSE tl.template END AS line
  FROM st JOIN tl ON st.miss_count BETWEEN tl.lo AND tl.hi)"""


SCREEN_LINES = _screen_lines(_STORED_STATE) + " SELECT * FROM lines"

RENDER_ROUND_SCREENS = _screen_lines(_STORED_STATE) + """
SELECT st.player_id, st.round_no,
  coalesce(string_agg(l.line, chr(10) ORDER BY l.line_no, l.lo, l.hi, l.template), '') AS report
FROM st LEFT JOIN lines l USING (player_id, round_no) GROUP BY st.player_id, st.round_no"""

SCREENS_FROM_LOG = _screen_lines("WITH " + _REBUILT + "," + _state_of("rebuilt")) + """
SELECT st.player_id, st.round_no::BIGINT AS round_no,
  coalesce(string_agg(l.line, chr(10) ORDER BY l.line_no, l.lo, l.hi, l.template), '') AS report
FROM st LEFT JOIN lines l USING (player_id, round_no) GROUP BY st.player_id, st.round_no"""

REQUESTS_BY_KIND_DAILY = "WITH " + _COMMANDS + f"""
SELECT {_day('ts')} AS day, kind, count(*) AS n_requests, count(reject) AS n_rejected FROM cmds GROUP BY 1, 2"""

REJECT_REASONS_DAILY = "WITH " + _COMMANDS + f"""
SELECT {_day('ts')} AS day, reject, count(*) AS n_requests FROM cmds WHERE reject IS NOT NULL GROUP BY 1, 2"""

DAILY_ACTIVE_PLAYERS = "WITH " + _COMMANDS + f"""
SELECT {_day('ts')} AS day, count(DISTINCT player_id) AS n_players, count(*) AS n_requests
FROM cmds WHERE reject IS NULL GROUP BY 1"""

CLIENT_VERSIONS_REPORT = "WITH " + _COMMANDS + """,
cl AS (SELECT DISTINCT player_id, seq, client FROM requests)
SELECT cl.client, count(*) AS n_requests, count(c.reject) AS n_rejected, count(c.reject) / count(*) AS reject_share
FROM cmds c JOIN cl USING (player_id, seq) GROUP BY cl.client"""

DUPLICATE_DELIVERY_REPORT = f"""
SELECT {_day('received_at')} AS day, count(*) AS n_rows, count(DISTINCT (player_id, seq)) AS n_requests,
  count(*) - count(DISTINCT (player_id, seq)) AS n_repeated
FROM requests GROUP BY 1"""

LATE_ARRIVAL_REPORT = f"""
WITH d AS (SELECT DISTINCT player_id, seq, ts, received_at FROM requests)
SELECT {_day('ts')} AS day, count(*) AS n_requests,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 300000000) AS n_late,
  max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_s
FROM d GROUP BY 1"""

ROUND_DURATIONS = "WITH " + _SCANNED + """
SELECT player_id, round_no::BIGINT AS round_no, count(*) AS n_requests, min(ts) AS first_ts, max(ts) AS last_ts,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
FROM scanned WHERE round_no > 0 GROUP BY player_id, round_no"""

LEVEL_SWITCH_MATRIX = "WITH " + _COMMANDS + """,
lv AS (SELECT player_id, seq, arg FROM cmds WHERE kind = 'level' AND reject IS NULL),
sw AS (SELECT coalesce(lag(arg) OVER (PARTITION BY player_id ORDER BY seq), 'normal') AS from_level, arg AS to_level FROM lv)
SELECT from_level, to_level, count(*) AS n_switches FROM sw WHERE from_level <> to_level GROUP BY 1, 2"""

UPSERT_PLAYER_LEVELS = "WITH " + _COMMANDS + """,
nw AS (SELECT player_id, arg_max(arg, seq) AS level, max(seq) AS seq, arg_max(ts, seq) AS ts
       FROM cmds WHERE kind = 'level' AND reject IS NULL GROUP BY player_id)
SELECT coalesce(p.player_id, nw.player_id) AS player_id,
  CASE WHEN nw.seq IS NOT NULL AND (p.as_of_seq IS NULL OR nw.seq > p.as_of_seq) THEN nw.level ELSE p.level END AS level,
  CASE WHEN nw.seq IS NOT NULL AND (p.as_of_seq IS NULL OR nw.seq > p.as_of_seq) THEN nw.seq ELSE p.as_of_seq END AS as_of_seq,
  CASE WHEN nw.seq IS NOT NULL AND (p.as_of_seq IS NULL OR nw.seq > p.as_of_seq) THEN nw.ts ELSE p.updated_at END AS updated_at
FROM player_levels p FULL JOIN nw ON p.player_id = nw.player_id"""

MERGE_REBUILT_ROUNDS = "WITH " + _REBUILT + "," + _ROUNDS + """
SELECT coalesce(b.player_id, r0.player_id) AS player_id, coalesce(b.round_no, r0.round_no)::BIGINT AS round_no,
  CASE WHEN b.player_id IS NOT NULL THEN b.level ELSE r0.level END AS level,
  CASE WHEN b.player_id IS NOT NULL THEN b.word_id ELSE r0.word_id END AS word_id,
  CASE WHEN b.player_id IS NOT NULL THEN b.guesses ELSE r0.guesses END AS guesses,
  CASE WHEN b.player_id IS NOT NULL THEN b.last_ts ELSE r0.updated_at END AS updated_at
FROM rebuilt b FULL JOIN r0 ON b.player_id = r0.player_id AND b.round_no = r0.round_no"""

WINNING_NIGHTMARE_SETS = f"""
WITH abc AS (SELECT chr(65 + i::INT) AS letter FROM range(26) t(i)),
sets AS (SELECT a.letter l1, b.letter l2, c.letter l3, d.letter l4, e.letter l5
         FROM abc a, abc b, abc c, abc d, abc e
         WHERE a.letter < b.letter AND b.letter < c.letter AND c.letter < d.letter AND d.letter < e.letter),
w AS (SELECT length(word) AS len, {_up('word')} AS u FROM lexicon),
lens AS (SELECT DISTINCT len FROM w),
cnt AS (
  SELECT s.l1, s.l2, s.l3, s.l4, s.l5, w.len, count(*) AS n
  FROM sets s JOIN w ON strpos(w.u, s.l1) = 0 AND strpos(w.u, s.l2) = 0 AND strpos(w.u, s.l3) = 0
    AND strpos(w.u, s.l4) = 0 AND strpos(w.u, s.l5) = 0
  GROUP BY ALL)
SELECT s.l1, s.l2, s.l3, s.l4, s.l5, lens.len::INT AS len, coalesce(cnt.n, 0) AS n_left
FROM sets s CROSS JOIN lens
LEFT JOIN cnt ON cnt.l1 = s.l1 AND cnt.l2 = s.l2 AND cnt.l3 = s.l3 AND cnt.l4 = s.l4 AND cnt.l5 = s.l5 AND cnt.len = lens.len
WHERE coalesce(cnt.n, 0) <= 1"""

WORDLIST_ELEMENTS = """
latest AS (SELECT DISTINCT ON (list_id) * FROM wordlists ORDER BY list_id, fetched_at DESC),
st AS (SELECT *, CASE WHEN body IS NULL THEN 'null_body'
                      WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'not_array' ELSE 'ok' END AS status
       FROM latest),
el AS (
  SELECT st.list_id, (i - 1)::BIGINT AS pos, json_extract(st.body, '$[' || (i - 1) || ']') AS e
  FROM st, range(1, json_array_length(st.body)::BIGINT + 1) r(i) WHERE st.status = 'ok'),
kept AS (
  SELECT list_id, pos, json_extract_string(e, '$') AS s FROM el
  WHERE json_type(e) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '[A-Za-z]+'))"""

BUILD_LEXICON = "WITH " + WORDLIST_ELEMENTS + """
SELECT list_id, pos AS word_id, lower(s) AS word FROM kept"""

WORDLIST_QUALITY_REPORT = "WITH " + WORDLIST_ELEMENTS + """
SELECT st.list_id, st.fetched_at, st.status,
  CASE WHEN st.status = 'ok' THEN json_array_length(st.body)::BIGINT END AS n_elements,
  CASE WHEN st.status = 'ok' THEN (SELECT count(*) FROM kept k WHERE k.list_id = st.list_id) END AS n_kept,
  CASE WHEN st.status = 'ok' THEN json_array_length(st.body)::BIGINT
    - (SELECT count(*) FROM kept k WHERE k.list_id = st.list_id) END AS n_dropped
FROM st"""

EXTEND_LEXICON = "WITH " + WORDLIST_ELEMENTS + f""",
fresh AS (SELECT DISTINCT lower(s) AS word FROM kept
          WHERE lower(s) NOT IN (SELECT {_low('word')} FROM lexicon)),
top AS (SELECT coalesce(max(word_id), -1) AS m FROM lexicon)
SELECT word_id, word FROM lexicon
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY word COLLATE "C") AS word_id, word FROM fresh"""


def reference_sql() -> dict[str, str]:
    """Query lambda name: DuckDB SQL text."""
    return {
        "ingest_requests": INGEST_REQUESTS,
        "level_timeline": LEVEL_TIMELINE,
        "round_assignment": ROUND_ASSIGNMENT,
        "current_levels": CURRENT_LEVELS,
        "rebuild_rounds": REBUILD_ROUNDS,
        "rebuilt_round_state": REBUILT_ROUND_STATE,
        "assign_targets": ASSIGN_TARGETS,
        "derive_round_state": DERIVE_ROUND_STATE,
        "missed_letters": MISSED_LETTERS,
        "unguessed_letters": UNGUESSED_LETTERS,
        "pattern_match": PATTERN_MATCH,
        "round_candidates": ROUND_CANDIDATES,
        "candidate_counts": CANDIDATE_COUNTS,
        "round_hints": ROUND_HINTS,
        "letter_hints": LETTER_HINTS,
        "top_hint_per_round": TOP_HINT_PER_ROUND,
        "top_hint_accuracy": TOP_HINT_ACCURACY,
        "outcome_by_level": OUTCOME_BY_LEVEL,
        "miss_count_histogram": MISS_COUNT_HISTOGRAM,
        "player_scorecard": PLAYER_SCORECARD,
        "word_difficulty": WORD_DIFFICULTY,
        "hardest_words_top_k": HARDEST_WORDS_TOP_K,
        "letter_hit_rates": LETTER_HIT_RATES,
        "guess_order_hit_curve": GUESS_ORDER_HIT_CURVE,
        "first_guess_frequency": FIRST_GUESS_FREQUENCY,
        "audit_rounds": AUDIT_ROUNDS,
        "orphan_proposals": ORPHAN_PROPOSALS,
        "unused_words": UNUSED_WORDS,
        "word_lengths": WORD_LENGTHS,
        "duplicate_words": DUPLICATE_WORDS,
        "lexicon_letter_coverage": LEXICON_LETTER_COVERAGE,
        "letter_position_families": LETTER_POSITION_FAMILIES,
        "template_band_coverage": TEMPLATE_BAND_COVERAGE,
        "screen_lines": SCREEN_LINES,
        "render_round_screens": RENDER_ROUND_SCREENS,
        "screens_from_log": SCREENS_FROM_LOG,
        "requests_by_kind_daily": REQUESTS_BY_KIND_DAILY,
        "reject_reasons_daily": REJECT_REASONS_DAILY,
        "daily_active_players": DAILY_ACTIVE_PLAYERS,
        "client_versions_report": CLIENT_VERSIONS_REPORT,
        "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
        "late_arrival_report": LATE_ARRIVAL_REPORT,
        "round_durations": ROUND_DURATIONS,
        "level_switch_matrix": LEVEL_SWITCH_MATRIX,
        "upsert_player_levels": UPSERT_PLAYER_LEVELS,
        "merge_rebuilt_rounds": MERGE_REBUILT_ROUNDS,
        "winning_nightmare_sets": WINNING_NIGHTMARE_SETS,
        "build_lexicon": BUILD_LEXICON,
        "wordlist_quality_report": WORDLIST_QUALITY_REPORT,
        "extend_lexicon": EXTEND_LEXICON,
    }
