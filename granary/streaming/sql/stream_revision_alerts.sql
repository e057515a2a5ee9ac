SELECT row_id, domain, area_code, item_code, element_code, year,
       old.value AS old_value,
       new.value AS new_value,
       100 * (new.value - old.value) / nullif(abs(old.value), 0) AS change_pct
FROM judged_rows AS new
JOIN observation AS old USING (domain, area_code, item_code, element_code, year)
WHERE outcome = 'usable' AND 10 * abs(new.value - old.value) > abs(old.value)
