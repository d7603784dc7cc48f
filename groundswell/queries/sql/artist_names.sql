SELECT id AS artist_id, name_key, name_norm, is_display_safe,
       if(is_display_safe, name, '[redacted]') AS display_name,
       id || '-' || CASE WHEN NOT is_display_safe THEN 'redacted'
                         WHEN words = '' THEN 'artist' ELSE words END AS slug
FROM (
    SELECT id, name, lower(trim(name, ' ')) AS name_key,
           coalesce(array_to_string([
               coalesce(MAP {'ø': 'o', 'ł': 'l', 'đ': 'd', 'ß': 'ss', 'æ': 'ae', 'œ': 'oe',
                             'þ': 'th'}[base], base)
               FOR base IN [if(regexp_matches(c, '\p{Latin}'), strip_accents(c), c)
                            FOR c IN string_split(name_key, '')
                            IF unicode(c) NOT BETWEEN 768 AND 879]], ''), '') AS name_norm,
           coalesce(array_to_string(regexp_extract_all(name_norm, '[\p{L}\p{Nd}]+'), '-'), '')
               AS words,
           NOT regexp_matches(name, 'badword|grawlix', 'i') AS is_display_safe
    FROM artists)
