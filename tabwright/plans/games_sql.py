"""DuckDB reference queries for the agent log jobs."""


def _build_reward_ctes(condition: str, order_by: str) -> str:
    return f"""
steps AS (
    SELECT DISTINCT run_id, step_no, played_at, action_code, CASE WHEN isfinite(score) THEN score END AS score,
           coalesce(is_terminal, false) AS is_terminal
    FROM game_steps WHERE {condition}),
episodes AS (
    SELECT *, (sum(is_terminal::INT) OVER (PARTITION BY run_id ORDER BY {order_by}) - is_terminal::INT)::BIGINT AS episode
    FROM steps),
rewards AS (
    SELECT *, row_number() OVER own - 1 AS episode_step, score - coalesce(lag(score IGNORE NULLS) OVER own, 0) AS reward
    FROM episodes WINDOW own AS (PARTITION BY run_id, episode ORDER BY {order_by}))"""


def _number(catch_key: str, snake_key: str) -> str:
    json_expr = f"CASE game WHEN 'catch' THEN state -> '{catch_key}' WHEN 'snake' THEN state -> '{snake_key}' END"
    double_expr = f"try_cast(({json_expr})::VARCHAR AS DOUBLE)"
    return f"CASE WHEN isfinite({double_expr}) THEN {double_expr} END"


_ALL_REWARDS_CTES = _build_reward_ctes("true", "step_no")

STEP_REWARDS = f"WITH {_ALL_REWARDS_CTES} SELECT run_id, step_no, episode, episode_step, reward FROM rewards"

ON_TIME_STEP_REWARDS = f"""
WITH {_build_reward_ctes("epoch_us(received_at) - epoch_us(played_at) <= 600000000", "played_at, step_no")}
SELECT run_id, step_no, episode, reward FROM rewards"""

EPISODE_SUMMARIES = f"""
WITH {_ALL_REWARDS_CTES}
SELECT run_id, episode, min(step_no) AS first_step, max(step_no) AS last_step, count(*) AS n_steps,
       arg_max(score, step_no) AS total_reward, count(*) FILTER (reward > 0) AS n_gains,
       count(*) FILTER (reward < 0) AS n_losses, arg_max(is_terminal, step_no) AS finished
FROM rewards GROUP BY ALL"""

TWO_FRAME_BLOCKS = f"""
WITH {_ALL_REWARDS_CTES}
SELECT run_id, episode, episode_step // 2 AS block_no, min(step_no) AS first_step,
       first(action_code ORDER BY step_no) AS action_code, count(*)::INT AS n_steps,
       coalesce(sum(reward), 0) AS block_reward, arg_max(is_terminal, step_no) AS is_terminal
FROM rewards GROUP BY ALL"""

STATE_VECTORS = f"""
WITH states AS (
    SELECT DISTINCT run_id, step_no, game,
           CASE WHEN json_valid(state_json) AND regexp_matches(state_json, '^\\s*[{{]')
                THEN state_json::JSON END AS state
    FROM game_steps)
SELECT run_id, step_no, state IS NOT NULL AS has_state,
       {_number("player_x", "snake_head_x")} AS f1, {_number("player_vel", "snake_head_y")} AS f2,
       {_number("fruit_x", "food_x")} AS f3, {_number("fruit_y", "food_y")} AS f4,
       CASE WHEN game = 'snake' AND json_type(state, 'snake_body') = 'ARRAY'
            THEN json_array_length(state, 'snake_body')::DOUBLE END AS f5
FROM states"""
