SELECT v.view_id, a.*
FROM served a JOIN saved_views v
  ON (v.sources IS NULL OR list_contains(v.sources, a.source_system))
 AND (v.categories IS NULL OR list_contains(v.categories, a.category))
 AND (v.countries IS NULL OR list_contains(v.countries, a.country))
 AND (v.start_date IS NULL OR a.date >= v.start_date)
 AND (v.end_date IS NULL OR a.date <= v.end_date)
 AND (v.search_text IS NULL
      OR regexp_matches(concat_ws(' ', a.title, a.description, a.category, a.country), v.search_text, 'i'))
