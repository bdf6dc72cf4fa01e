-- An expression: the compass rose, clockwise from north.
split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')
