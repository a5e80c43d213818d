FROM ${providers_by_country}
