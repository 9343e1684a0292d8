-- Each employee's dates with day and month swapped wherever the day can be a month.
-- uses: load_employees
SELECT employee_id, texts[1] AS hire_text, texts[2] AS birth_text,
       swapped[1] AS hire_date, swapped[2] AS birth_date, swapped != dates AS changed
FROM (
    SELECT employee_id, [hire_date, birth_date] AS dates,
           [concat_ws('-', month(d), day(d), year(d)) FOR d IN dates] AS texts,
           [if(day(d) <= 12, make_date(year(d), least(day(d), 12), month(d)), d) FOR d IN dates] AS swapped
    FROM load_employees
)
