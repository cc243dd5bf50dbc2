from creaseline.cli import main

main()
