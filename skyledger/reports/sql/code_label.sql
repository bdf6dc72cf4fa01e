-- An expression: the description of the WMO `weather_code`.
CASE WHEN weather_code IS NULL THEN '' ELSE coalesce(MAP {
    0: 'clear sky', 1: 'mainly clear', 2: 'partly cloudy', 3: 'overcast', 45: 'fog', 48: 'rime fog',
    51: 'light drizzle', 53: 'drizzle', 55: 'dense drizzle', 56: 'freezing drizzle',
    57: 'freezing drizzle', 61: 'slight rain', 63: 'rain', 65: 'heavy rain', 66: 'freezing rain',
    67: 'freezing rain', 71: 'slight snow', 73: 'snow', 75: 'heavy snow', 77: 'snow grains',
    80: 'rain showers', 81: 'rain showers', 82: 'violent rain showers', 85: 'snow showers',
    86: 'snow showers', 95: 'thunderstorm', 96: 'thunderstorm with hail',
    99: 'thunderstorm with heavy hail'
}[weather_code], 'unknown code') END
