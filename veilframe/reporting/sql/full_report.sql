WITH persons AS (FROM stored_persons)
SELECT max(percentage) FILTER (section = 'germany_gmail_percentage') AS germany_gmail_percentage,
       coalesce(list(struct_pack(rank, country := label, user_count) ORDER BY position)
                FILTER (section = 'top_gmail_countries'), []) AS top_gmail_countries,
       max(user_count) FILTER (section = 'seniors_with_gmail') AS seniors_with_gmail,
       coalesce(list(struct_pack(email_provider := label, user_count, percentage) ORDER BY position)
                FILTER (section = 'email_provider_stats'), []) AS email_provider_stats,
       coalesce(list(struct_pack(country := label, user_count, percentage) ORDER BY position)
                FILTER (section = 'country_stats'), []) AS country_stats,
       coalesce(list(struct_pack(age_group := label, user_count, percentage) ORDER BY position)
                FILTER (section = 'age_group_stats'), []) AS age_group_stats
FROM ${report_entries}
