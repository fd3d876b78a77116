WITH days AS (
    SELECT seq, record_date, month(record_date)::INT AS m, 2 * pi() * (isodow(record_date) - 1) / 7 AS w,
           2 * pi() * dayofyear(record_date) / 365 AS d,
           list_transform(
               list_transform(['12-22', '03-14', '06-27', '11-26', '01-23'], lambda e: (year(record_date) || '-' || e)::DATE),
               lambda e: (if(e > record_date, e, (e + INTERVAL 1 YEAR)::DATE) - record_date)::INT) AS waits
    FROM {{clean_basic_history}}
)
SELECT seq, record_date, m AS month, year(record_date)::INT AS year, quarter(record_date)::INT AS quarter,
       (isodow(record_date) > 5)::INT AS is_weekend, (m >= 11)::INT AS is_year_end, (m >= 11)::INT AS is_holiday_season,
       (m IN (12, 1, 2))::INT AS season_winter, (m BETWEEN 3 AND 5)::INT AS season_spring,
       (m BETWEEN 6 AND 8)::INT AS season_summer, (m BETWEEN 9 AND 11)::INT AS season_fall,
       sin(2 * pi() * m / 12) AS month_sin, cos(2 * pi() * m / 12) AS month_cos, sin(w) AS dow_sin, cos(w) AS dow_cos,
       sin(d) AS dayofyear_sin, cos(d) AS dayofyear_cos, sin(d) AS sin_doy, cos(d) AS cos_doy,
       sin(2 * d) AS sin_doy2, cos(2 * d) AS cos_doy2,
       waits[1] AS days_to_winter_sale, waits[2] AS days_to_spring_sale, waits[3] AS days_to_summer_sale,
       waits[4] AS days_to_autumn_sale, waits[5] AS days_to_lunar_new_year, list_min(waits) AS days_to_nearest_event
FROM days
