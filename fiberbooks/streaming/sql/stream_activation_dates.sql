FROM (${activation_dates})
