SELECT * EXCLUDE (place), place IS NOT NULL AS has_place, place.country_code, place.town
FROM posts
WHERE contains(lower(text), 'covid')
