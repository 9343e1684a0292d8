-- The calendar with holidays and business days.
-- uses: build_calendar
SELECT date_id, calendar_date, day, month, month_name, day_of_year, day_of_week, weekday_name,
       day_of_week <= 5 AND holiday_name IS NULL AS is_business_day, holiday_name IS NOT NULL AS is_holiday,
       holiday_name, quarter, half_year
FROM build_calendar
LEFT JOIN (
    SELECT TRY_CAST(h.day AS INTEGER) AS on_day, lower(h.month) AS in_month, min(name) AS holiday_name
    FROM (
        SELECT regexp_extract(content, '^" *(\d\d?)-([A-Za-z]{3}) *","((?:[^"]|"")*)"$', ['day', 'month', 'name']) AS h,
               trim(replace(h['name'], '""', '"'), ' ') AS name
        FROM holiday_file WHERE line_no > 1
    )
    WHERE length(name) BETWEEN 1 AND 50
    GROUP BY ALL
) ON on_day = day AND in_month = lower(left(month_name, 3))
