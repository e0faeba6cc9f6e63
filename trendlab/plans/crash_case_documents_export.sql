-- Every crash row as a JSON document of all its columns; the report time as ISO text.
SELECT case_number, unit_number,
       json_object('case_number', case_number, 'unit_number', unit_number, 'crash_date', crash_date,
                   'crash_time', crash_time, 'crash_severity', crash_severity, 'drug_or_alcohol', drug_or_alcohol,
                   'county_number', county_number, 'county', county, 'city', city,
                   'total_vehicles', total_vehicles, 'injuries', injuries, 'fatalities', fatalities,
                   'weather', weather, 'surface', surface, 'light', light,
                   'latitude', latitude, 'longitude', longitude,
                   'reported_at', rtrim(rtrim(strftime(reported_at, '%Y-%m-%dT%H:%M:%S.%f'), '0'), '.'))::VARCHAR AS document
FROM crash_reports
