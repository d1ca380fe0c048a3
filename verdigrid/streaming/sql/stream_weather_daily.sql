SELECT field_id, make_timestamp(epoch_us(fetched_at))::DATE AS weather_day,
       count(*) FILTER (ok) AS good, count(*) FILTER (NOT ok) AS bad,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp,
       avg(humidity) AS mean_humidity, avg(pressure) AS mean_pressure, avg(clouds) AS mean_clouds
FROM weather
WHERE field_id IS NOT NULL
GROUP BY ALL
