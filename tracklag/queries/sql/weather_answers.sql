WITH parsed AS (
    SELECT DISTINCT response_id, train_no, fetched_at, http_status,
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM weather_responses
), decoded AS (
    SELECT *, from_json(document -> 'daily', '{
        "time": ["VARCHAR"], "temperature_2m_max": ["DOUBLE"], "temperature_2m_min": ["DOUBLE"],
        "temperature_2m_mean": ["DOUBLE"], "precipitation_sum": ["DOUBLE"], "rain_sum": ["DOUBLE"],
        "wind_speed_10m_max": ["DOUBLE"], "wind_gusts_10m_max": ["DOUBLE"],
        "relative_humidity_2m_mean": ["DOUBLE"], "weather_code": ["INTEGER"]}') AS d
    FROM parsed
)
SELECT response_id, train_no, fetched_at, d AS daily,
    CASE WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'failed'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(len(d.time), 0) = 0 THEN 'no_daily'
        WHEN list_bool_or([coalesce(len(a), 0) < len(d.time) FOR a IN [
            d.temperature_2m_max, d.temperature_2m_min, d.temperature_2m_mean, d.precipitation_sum,
            d.rain_sum, d.wind_speed_10m_max, d.wind_gusts_10m_max, d.relative_humidity_2m_mean,
            d.weather_code]]) THEN 'ragged' END AS reason
FROM decoded
