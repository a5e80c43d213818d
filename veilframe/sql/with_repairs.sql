-- The rows of `dated` with whole emails reduced to providers, and birthdays to bands.
SELECT * EXCLUDE (born, age, decade, age_group)
         REPLACE (CASE WHEN email LIKE '%@%@%' OR email = '****@****' THEN '****@****'
                       ELSE string_split(email, '@')[-1] END AS email,
                  if(birthday NOT IN ${age_band_labels}, age_group, birthday) AS birthday)
FROM ${with_age}
